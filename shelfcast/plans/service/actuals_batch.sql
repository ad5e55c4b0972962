SELECT seq, sku, time_key, pvp_is_competitora, pvp_is_competitorb,
    c.pvp_is_competitora_actual, c.pvp_is_competitorb_actual,
    l.sku IS NOT NULL AND seq = max(seq) OVER (PARTITION BY c.sku, c.time_key) AS is_final,
    coalesce(c.error, CASE WHEN l.sku IS NULL THEN 'not_found' END) AS error
FROM parse_actual_calls c LEFT JOIN forecast_prices l USING (sku, time_key)
