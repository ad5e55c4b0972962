WITH firsts AS (
    SELECT sku, time_key, min(seq) AS first_seq FROM valid_requests GROUP BY sku, time_key
), judged AS (
    SELECT a.seq, a.sku, a.time_key, first_seq, CASE
        WHEN a.seq NOT IN (SELECT seq FROM valid_reports) THEN 'invalid'
        WHEN l.sku IS NOT NULL THEN 'stored'
        WHEN first_seq IS NULL THEN 'never_forecast'
        WHEN first_seq <= a.seq THEN 'requested'
        ELSE 'too_early'
    END AS outcome
    FROM actual_prices a
    LEFT JOIN forecast_prices l USING (sku, time_key)
    LEFT JOIN firsts USING (sku, time_key)
)
SELECT seq, sku, time_key, outcome,
    CASE WHEN outcome IN ('requested', 'too_early') THEN first_seq END AS forecast_seq
FROM judged
