WITH offered AS (
    SELECT * FROM rows_to_score
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (competitor, sku, time_key))))
), wanted AS (
    SELECT *, (row_number() OVER (PARTITION BY competitor ORDER BY col_no))::INT AS input_no
    FROM model_columns WHERE feature NOT IN ('pvp_was', 'time_key', 'sku', 'competitor')
)
SELECT competitor, sku, time_key, input_no, feature,
    CASE WHEN dtype <> 'category' OR list_contains(categories, x) THEN x END AS input_value
FROM rows_to_score
JOIN wanted USING (competitor)
LEFT JOIN offered USING (competitor, sku, time_key, feature)
