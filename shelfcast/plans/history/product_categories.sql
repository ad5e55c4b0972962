SELECT sku, arg_min_null(structure_level_2, src_ord) AS structure_level_2,
    arg_max_null(structure_level_2, src_ord) AS latest_category,
    count(*) AS n_rows, count(DISTINCT structure_level_2) AS n_categories
FROM structure_history WHERE sku IS NOT NULL GROUP BY sku
