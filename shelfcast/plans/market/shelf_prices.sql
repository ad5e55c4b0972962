SELECT competitor, sku, time_key, pvp_was AS price, leaflet,
    coalesce(structure_level_2, 0) AS category
FROM product_prices LEFT JOIN product_categories USING (sku)
WHERE competitor IS NOT NULL AND sku IS NOT NULL AND time_key IS NOT NULL
    AND isfinite(pvp_was) AND pvp_was > 0
QUALIFY row_number() OVER (PARTITION BY competitor, sku, time_key ORDER BY src_ord) = 1
