SELECT * REPLACE (CASE WHEN NOT isnan(pvp_was) THEN pvp_was END AS pvp_was),
    CASE WHEN isfinite(pvp_was) THEN pvp_was END AS finite_price
FROM price_history
WHERE competitor IS NOT NULL AND sku IS NOT NULL AND time_key IS NOT NULL
