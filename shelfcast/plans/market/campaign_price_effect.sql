SELECT competitor, start_date, end_date, chain_campaign, count(ratio) AS n_skus,
    avg(ratio) AS mean_ratio
FROM (
    SELECT c.*, sku,
        avg(price) FILTER (time_key >= start_date) / avg(price) FILTER (time_key < start_date) AS ratio
    FROM complete_campaigns c
    LEFT JOIN shelf_prices s ON s.competitor = c.competitor
        AND time_key BETWEEN start_date - 14 AND end_date
    GROUP BY ALL
)
GROUP BY ALL
