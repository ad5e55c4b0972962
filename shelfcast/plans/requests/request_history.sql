SELECT *, (SELECT max(time_key) FROM product_prices) AS last_observed
FROM (
    SELECT competitor, sku, time_key, src_ord, pvp_was, leaflet, false AS is_target
    FROM price_observations
    WHERE competitor IN ('competitorA', 'competitorB') AND sku IN (SELECT sku FROM asked_days)
    UNION ALL
    SELECT competitor, sku, day, NULL, NULL, NULL, true FROM asked_days JOIN rivalries ON true
)
