-- Per valid request and competitor: its features and its forecast.
WITH sums AS (
    SELECT competitor, sku, time_key, sum(leaf_value) AS forecast FROM reached_leaves GROUP BY ALL
)
SELECT seq, r.sku, r.time_key, f.* EXCLUDE (sku, time_key), forecast
FROM rows_to_score f
JOIN sums USING (competitor, sku, time_key)
JOIN valid_requests r ON f.sku = r.sku AND f.time_key = r.day
