SELECT sku, a.competitor AS seller_1, b.competitor AS seller_2, count(*) AS n_days,
    avg((a.price = b.price)::INT) AS match_share,
    CASE
        WHEN count(DISTINCT a.price) = 1 OR count(DISTINCT b.price) = 1 THEN NULL
        WHEN abs(corr(a.price, b.price)) < 1e-9 THEN 0
        ELSE corr(a.price, b.price)
    END AS correlation
FROM shelf_prices a JOIN shelf_prices b USING (sku, time_key)
WHERE a.competitor IN ('chain', 'competitorA') AND b.competitor IN ('competitorA', 'competitorB')
    AND a.competitor <> b.competitor
GROUP BY sku, a.competitor, b.competitor
