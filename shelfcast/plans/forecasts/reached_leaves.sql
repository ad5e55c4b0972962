-- Every row walked down every tree, one node at a time.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, competitor, sku, time_key FROM rows_to_score
), inputs AS MATERIALIZED (
    SELECT row_no, feature, input_value
    FROM numbered JOIN model_inputs USING (competitor, sku, time_key)
), walk AS (
    SELECT row_no, competitor, tree_no, node_no
    FROM numbered JOIN model_nodes USING (competitor) WHERE node_no = 0
    UNION ALL
    SELECT row_no, competitor, tree_no,
        CASE WHEN CASE
            WHEN input_value IS NULL THEN null_left
            WHEN node_kind = 'at_most' THEN input_value <= threshold
            ELSE list_contains(categories, input_value)
        END THEN left_node ELSE right_node END
    FROM walk
    JOIN model_nodes USING (competitor, tree_no, node_no)
    LEFT JOIN inputs USING (row_no, feature)
    WHERE node_kind <> 'leaf'
)
SELECT competitor, sku, time_key, tree_no, leaf_value
FROM walk
JOIN model_nodes USING (competitor, tree_no, node_no)
JOIN numbered USING (row_no, competitor)
WHERE node_kind = 'leaf'
