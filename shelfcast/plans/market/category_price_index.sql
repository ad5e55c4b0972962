SELECT o.competitor, o.category AS structure_level_2, strftime(time_key, '%Y%m')::INT AS month_key,
    count(*) AS n_pairs, 100 * exp(avg(ln(o.price / c.price))) AS price_index,
    count(*) FILTER (o.price < c.price) AS n_cheaper, count(*) FILTER (o.price > c.price) AS n_dearer
FROM shelf_prices o JOIN shelf_prices c USING (sku, time_key)
WHERE o.competitor IN ('competitorA', 'competitorB') AND c.competitor = 'chain' GROUP BY ALL
