SELECT competitor, feature, category,
    (row_number() OVER (PARTITION BY competitor, feature ORDER BY category) - 1)::INT
        AS category_index,
    count(*) AS n_days
FROM (
    SELECT competitor, 'leaflet' AS feature, leaflet::BIGINT AS category FROM training_features
    UNION ALL SELECT competitor, 'structure_level_2', structure_level_2 FROM training_features
)
GROUP BY competitor, feature, category
