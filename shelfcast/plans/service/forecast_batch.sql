-- asked_days := called_days
SELECT seq, sku, time_key, f.pvp_is_competitora, f.pvp_is_competitorb,
    error IS NULL AND l.sku IS NULL AND seq = min(seq) OVER (PARTITION BY c.sku, c.time_key)
        AS inserted,
    error
FROM parse_forecast_calls c
LEFT JOIN asked_day_forecasts f USING (sku, time_key)
LEFT JOIN forecast_prices l USING (sku, time_key)
