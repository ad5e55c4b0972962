-- Finite forecasts with their finite actuals; the day is null where the key is no date.
SELECT p.*, forecast - actual AS error, day, (time_key // 100)::INT AS month_key,
    coalesce(structure_level_2, 0) AS structure_level_2
FROM (
    SELECT sku, time_key, unnest(['competitorA', 'competitorB']) AS competitor,
        unnest([pvp_is_competitora, pvp_is_competitorb]) AS forecast,
        unnest([pvp_is_competitora_actual, pvp_is_competitorb_actual]) AS actual
    FROM forecast_prices
) p
LEFT JOIN dated_ledger USING (sku, time_key)
LEFT JOIN product_categories USING (sku)
WHERE isfinite(forecast) AND isfinite(actual)
