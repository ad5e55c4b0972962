-- price_history := prices_with_deliveries
WITH marked AS (
    SELECT *, coalesce(src_ord <= (SELECT max(src_ord) FROM product_prices), false) AS is_old
    FROM price_observations
)
SELECT competitor, sku, time_key,
    arg_min(pvp_was, src_ord) AS pvp_was, arg_min(leaflet, src_ord) AS leaflet,
    CASE
        WHEN NOT bool_or(is_old) THEN 'inserted'
        WHEN count(pvp_was) > 0 AND count(pvp_was) FILTER (is_old) = 0
            OR count(leaflet) > 0 AND count(leaflet) FILTER (is_old) = 0 THEN 'filled'
        ELSE 'unchanged'
    END AS change
FROM marked GROUP BY competitor, sku, time_key
