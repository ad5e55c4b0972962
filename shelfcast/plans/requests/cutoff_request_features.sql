-- price_history := prices_until_cutoff
SELECT seq, competitor, sku, time_key, (SELECT cutoff FROM holdout_cutoff) AS cutoff,
    * EXCLUDE (seq, competitor, sku, time_key)
FROM request_features
