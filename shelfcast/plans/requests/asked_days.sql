-- The skus and days to build features for, unless a statement substitutes others.
SELECT DISTINCT sku, day FROM valid_requests
