-- The chain's rivals, in the two places that a competitor's rivals take.
SELECT 'chain' AS competitor, 'competitorA' AS peer, 'competitorB' AS chain
