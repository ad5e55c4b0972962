SELECT competitor, sku, time_key,
    arg_min(pvp_was, src_ord) AS pvp_was, arg_min(leaflet, src_ord) AS leaflet,
    arg_min_null(pvp_was, src_ord) AS first_row_price, count(*) AS n_rows
FROM price_observations GROUP BY competitor, sku, time_key
