-- The hierarchy followed by the good delivered rows.
SELECT src_ord, sku, structure_level_2 FROM product_structures
UNION ALL
SELECT (SELECT coalesce(max(src_ord), 0) FROM product_structures)
        + row_number() OVER (ORDER BY file_name, line_no),
    sku, structure_level_2
FROM load_structure_files WHERE error IS NULL
