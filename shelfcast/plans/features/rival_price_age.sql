WITH ages AS (
    SELECT o.competitor, r.rival, o.time_key,
        o.time_key - max(p.time_key) OVER (
            PARTITION BY o.competitor, r.rival, o.sku ORDER BY o.time_key) AS age
    FROM daily_prices o
    JOIN (SELECT competitor, unnest([peer, chain]) AS rival FROM rivalries) r USING (competitor)
    LEFT JOIN daily_prices p ON p.competitor = r.rival AND p.sku = o.sku
        AND p.time_key = o.time_key AND p.pvp_was IS NOT NULL
)
SELECT competitor, rival, strftime(time_key, '%Y%m')::INT AS month_key,
    count(*) FILTER (age = 0) AS n_fresh, count(*) FILTER (age > 0) AS n_carried,
    count(*) FILTER (age IS NULL) AS n_missing,
    avg(age) FILTER (age > 0) AS mean_age, (max(age) FILTER (age > 0))::INT AS max_age
FROM ages GROUP BY ALL
