-- asked_days := ledger_days
SELECT competitor, sku, time_key, CASE WHEN isfinite(kept) THEN kept END AS stored_forecast,
    new_forecast, new_forecast - stored_forecast AS drift
FROM (
    SELECT sku, time_key, unnest(['competitorA', 'competitorB']) AS competitor,
        unnest([l.pvp_is_competitora, l.pvp_is_competitorb]) AS kept,
        unnest([f.pvp_is_competitora, f.pvp_is_competitorb]) AS new_forecast
    FROM forecast_prices l JOIN asked_day_forecasts f USING (sku, time_key)
)
