-- The campaigns that features are built on, unless a statement substitutes others.
SELECT * FROM chain_campaigns
