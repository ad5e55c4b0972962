SELECT src_ord, competitor, sku, time_key, pvp_was,
    row_number() OVER (PARTITION BY competitor, sku ORDER BY time_key, src_ord) AS series_position,
    row_number() OVER (ORDER BY src_ord) - 1 AS file_position
FROM price_observations
