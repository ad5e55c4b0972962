WITH contests AS (
    SELECT *, rank() OVER (PARTITION BY sku, time_key ORDER BY price) AS from_below,
        rank() OVER (PARTITION BY sku, time_key ORDER BY price DESC) AS from_above
    FROM shelf_prices WHERE competitor IN ('chain', 'competitorA', 'competitorB')
    QUALIFY count(*) OVER (PARTITION BY sku, time_key) = 3
)
SELECT competitor, category AS structure_level_2, strftime(time_key, '%Y%m')::INT AS month_key,
    count(*) AS n_contests, avg((from_above = 3)::INT) AS cheapest_share,
    avg((from_below = 3)::INT) AS dearest_share, avg(from_below) AS mean_rank
FROM contests GROUP BY ALL
