-- asked_days := next_week_days
SELECT f.sku, horizon, time_key, pvp_is_competitora, pvp_is_competitorb
FROM asked_days a
JOIN asked_day_forecasts f ON f.sku = a.sku AND time_key = strftime(day, '%Y%m%d')::INT
