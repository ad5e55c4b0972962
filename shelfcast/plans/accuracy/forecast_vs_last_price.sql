SELECT p.competitor, month_key, count(*) AS n_pairs, avg(abs(error)) AS model_mae,
    avg(abs(price - actual)) AS naive_mae,
    count(*) FILTER (abs(error) < abs(price - actual)) AS n_model_better
FROM (SELECT * FROM ledger_pairs WHERE day IS NOT NULL) p
ASOF JOIN shelf_prices s ON s.competitor = p.competitor AND s.sku = p.sku AND p.day > s.time_key
GROUP BY ALL
