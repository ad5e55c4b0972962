WITH known AS (
    SELECT competitor, sku, arg_max(price, time_key) AS naive
    FROM shelf_prices JOIN holdout_cutoff ON time_key <= cutoff GROUP BY competitor, sku
)
SELECT competitor, sku, time_key AS day, (time_key - cutoff)::INT AS horizon, price, naive
FROM shelf_prices JOIN known USING (competitor, sku) JOIN holdout_cutoff ON time_key > cutoff
WHERE competitor IN ('competitorA', 'competitorB')
