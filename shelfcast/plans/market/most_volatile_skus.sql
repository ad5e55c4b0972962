WITH recent AS (
    SELECT * FROM shelf_prices
    QUALIFY row_number() OVER (PARTITION BY competitor, sku ORDER BY time_key DESC) <= 30
), series AS (
    SELECT competitor, category, sku, count(*) AS n_days, stddev_samp(price) / avg(price) AS variation
    FROM recent GROUP BY competitor, category, sku HAVING count(DISTINCT price) > 1
)
SELECT competitor, category AS structure_level_2,
    (row_number() OVER (PARTITION BY competitor, category ORDER BY round(variation, 6) DESC, sku))::INT
        AS volatility_rank,
    sku, n_days, variation
FROM series QUALIFY volatility_rank <= 10
