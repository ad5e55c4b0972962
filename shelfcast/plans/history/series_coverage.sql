WITH days AS (
    SELECT competitor, sku, time_key, count(finite_price) AS prices,
        lead(time_key) OVER (PARTITION BY competitor, sku ORDER BY time_key) - time_key - 1 AS gap
    FROM price_observations GROUP BY competitor, sku, time_key
)
SELECT competitor, sku, min(time_key) AS first_day, max(time_key) AS last_day, count(*) AS n_days,
    count(*) FILTER (prices > 0) AS n_priced_days,
    last_day - first_day + 1 - n_days AS n_missing_days,
    coalesce(max(gap), 0)::INT AS longest_gap,
    ((SELECT max(time_key) FROM product_prices) - last_day)::INT AS days_stale
FROM days GROUP BY competitor, sku
