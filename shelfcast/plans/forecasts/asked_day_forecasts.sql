SELECT sku, strftime(l.time_key, '%Y%m%d')::INT AS time_key,
    sum(leaf_value) FILTER (competitor = 'competitorA') AS pvp_is_competitora,
    sum(leaf_value) FILTER (competitor = 'competitorB') AS pvp_is_competitorb
FROM reached_leaves l GROUP BY sku, l.time_key
