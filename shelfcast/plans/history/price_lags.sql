SELECT competitor, sku, time_key, first_row_price AS pvp_was,
    lag(first_row_price, 1) OVER series AS lag1_price,
    lag(first_row_price, 7) OVER series AS lag7_price
FROM daily_prices
WINDOW series AS (PARTITION BY competitor, sku ORDER BY time_key)
