SELECT competitor, sum(n)::BIGINT AS n_rows, count(*) AS n_keys,
    (sum(n) - count(*))::BIGINT AS n_duplicates,
    count(*) FILTER (prices > 1) AS n_conflicting_keys, max(n) AS max_rows_per_key
FROM (
    SELECT competitor, count(*) AS n, count(DISTINCT pvp_was) AS prices
    FROM price_observations GROUP BY competitor, sku, time_key
)
GROUP BY competitor
