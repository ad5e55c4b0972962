SELECT src_ord, sku, structure_level_2 FROM price_history LEFT JOIN product_categories USING (sku)
