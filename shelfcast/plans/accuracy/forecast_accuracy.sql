SELECT competitor, structure_level_2, month_key, count(*) AS n_pairs, avg(error) AS bias,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    avg(abs(error) / actual) FILTER (actual > 0) AS mape
FROM ledger_pairs WHERE day IS NOT NULL GROUP BY ALL
