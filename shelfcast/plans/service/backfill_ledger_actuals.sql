WITH filled AS (
    SELECT l.sku, l.time_key, a.price AS price_a, b.price AS price_b
    FROM dated_ledger l
    JOIN shelf_prices a ON a.competitor = 'competitorA' AND a.sku = l.sku AND a.time_key = l.day
    JOIN shelf_prices b ON b.competitor = 'competitorB' AND b.sku = l.sku AND b.time_key = l.day
    WHERE pvp_is_competitora_actual IS NULL AND pvp_is_competitorb_actual IS NULL
)
SELECT l.* REPLACE (
        coalesce(price_a, l.pvp_is_competitora_actual) AS pvp_is_competitora_actual,
        coalesce(price_b, l.pvp_is_competitorb_actual) AS pvp_is_competitorb_actual),
    price_a IS NOT NULL AS backfilled
FROM forecast_prices l LEFT JOIN filled USING (sku, time_key)
