WITH with_fallback AS (
    SELECT *, coalesce(
        stddev_samp(finite_price) OVER (PARTITION BY competitor, sku ORDER BY time_key, src_ord),
        stddev_samp(finite_price) OVER (PARTITION BY competitor, sku), 0) AS fallback
    FROM price_observations
)
SELECT src_ord, competitor, sku, time_key,
    coalesce(stddev_samp(finite_price) OVER (series ROWS 6 PRECEDING), fallback) AS rolling_std_7,
    coalesce(stddev_samp(finite_price) OVER (series ROWS 13 PRECEDING), fallback) AS rolling_std_14,
    coalesce(stddev_samp(finite_price) OVER (series ROWS 29 PRECEDING), fallback) AS rolling_std_30
FROM with_fallback
WINDOW series AS (PARTITION BY competitor, sku ORDER BY time_key, src_ord)
