WITH latest AS (
    SELECT competitor, sku, first(finite_price ORDER BY time_key DESC, src_ord) AS price
    FROM price_observations WHERE finite_price IS NOT NULL GROUP BY competitor, sku
)
SELECT *, NULL::BIGINT AS forecast_seq FROM forecast_prices
UNION ALL
SELECT r.sku, r.time_key, a.price, b.price, NULL, NULL, min(seq)
FROM valid_requests r
ANTI JOIN forecast_prices USING (sku, time_key)
LEFT JOIN latest a ON a.sku = r.sku AND a.competitor = 'competitorA'
LEFT JOIN latest b ON b.sku = r.sku AND b.competitor = 'competitorB'
GROUP BY r.sku, r.time_key, a.price, b.price
