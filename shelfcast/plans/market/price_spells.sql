WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY competitor, sku ORDER BY time_key)
        - row_number() OVER (PARTITION BY competitor, sku, price ORDER BY time_key) AS island
    FROM shelf_prices
), spells AS (
    SELECT competitor, sku, min(time_key) AS first_day, max(time_key) AS last_day,
        price AS pvp_was, count(*) AS n_days
    FROM islands GROUP BY competitor, sku, price, island
)
SELECT *, lag(pvp_was) OVER series AS previous_price, lead(first_day) OVER series AS next_change
FROM spells WINDOW series AS (PARTITION BY competitor, sku ORDER BY first_day)
