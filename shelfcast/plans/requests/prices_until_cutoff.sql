SELECT * FROM product_prices WHERE time_key <= (SELECT cutoff FROM holdout_cutoff)
