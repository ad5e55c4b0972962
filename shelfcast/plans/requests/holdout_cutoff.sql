SELECT max(time_key) - 28 AS cutoff FROM product_prices
