SELECT DISTINCT sku, horizon::INT AS horizon,
    (SELECT max(time_key) FROM product_prices) + horizon::INT AS day
FROM product_prices JOIN range(1, 8) week(horizon) ON sku IS NOT NULL
