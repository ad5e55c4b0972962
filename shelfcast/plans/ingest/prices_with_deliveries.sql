-- The history followed by the good delivered price rows.
SELECT src_ord, sku, time_key, competitor, pvp_was, leaflet FROM product_prices
UNION ALL
SELECT (SELECT coalesce(max(src_ord), 0) FROM product_prices)
        + row_number() OVER (ORDER BY file_name, line_no),
    sku, time_key, competitor, pvp_was, leaflet
FROM load_price_files WHERE error IS NULL
