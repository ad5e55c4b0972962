WITH moves AS (
    SELECT competitor, sku, time_key,
        sign(price - lag(price) OVER (PARTITION BY competitor, sku ORDER BY time_key)) AS way
    FROM shelf_prices WHERE competitor IN ('chain', 'competitorA', 'competitorB')
    QUALIFY way <> 0
), delays AS (
    SELECT m.competitor AS leader, follower, m.way, min(f.time_key - m.time_key) AS delay
    FROM moves m
    JOIN (VALUES ('chain'), ('competitorA'), ('competitorB')) s(follower) ON follower <> m.competitor
    LEFT JOIN moves f ON f.competitor = follower AND f.sku = m.sku AND f.way = m.way
        AND f.time_key BETWEEN m.time_key + 1 AND m.time_key + 7
    GROUP BY m.competitor, follower, m.way, m.sku, m.time_key
)
SELECT leader, follower, if(way > 0, 'up', 'down') AS direction, count(*) AS n_moves,
    count(delay) AS n_followed, avg(delay) AS mean_delay
FROM delays GROUP BY ALL
