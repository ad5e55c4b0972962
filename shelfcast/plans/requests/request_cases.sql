SELECT seq, v.competitor, r.sku, r.time_key,
    CASE
        WHEN count(d.time_key) = 0 THEN 'no_history'
        WHEN bool_or(d.time_key = r.day) THEN 'observed'
        WHEN r.day > (SELECT max(time_key) FROM product_prices) THEN 'future'
        ELSE 'gap'
    END AS request_case,
    coalesce(sum(n_rows) FILTER (d.time_key < r.day), 0)::BIGINT AS n_earlier_rows,
    (r.day - max(d.time_key) FILTER (d.time_key < r.day))::INT AS days_since_seen
FROM valid_requests r
JOIN rivalries v ON true
LEFT JOIN daily_prices d ON d.competitor = v.competitor AND d.sku = r.sku
GROUP BY seq, v.competitor, r.sku, r.time_key, r.day
