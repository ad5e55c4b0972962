-- price_history := prices_until_cutoff
-- asked_days := backtest_days
SELECT competitor, horizon, count(*) AS n_cases,
    avg(abs(price - if(competitor = 'competitorA', pvp_is_competitora, pvp_is_competitorb)))
        AS model_mae,
    avg(abs(price - naive)) AS naive_mae
FROM backtest_cases c
JOIN asked_day_forecasts f ON f.sku = c.sku AND time_key = strftime(day, '%Y%m%d')::INT
GROUP BY competitor, horizon
