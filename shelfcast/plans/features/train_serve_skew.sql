WITH sides AS (
    SELECT 'train' AS side, * EXCLUDE (sku, time_key, pvp_was) FROM training_features
    UNION ALL BY NAME SELECT 'serve' AS side, * EXCLUDE (seq, sku, time_key) FROM request_features
    UNION ALL BY NAME SELECT competitor FROM rivalries
), stacked AS (
    SELECT side, competitor, feature, CASE WHEN isfinite(raw) THEN raw END AS x
    FROM sides UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (side, competitor))))
)
SELECT competitor, feature,
    count(x) FILTER (side = 'train') AS n_train, avg(x) FILTER (side = 'train') AS train_mean,
    avg((abs(x) < 1e-9)::INT) FILTER (side = 'train') AS train_zero_share,
    count(x) FILTER (side = 'serve') AS n_serve, avg(x) FILTER (side = 'serve') AS serve_mean,
    avg((abs(x) < 1e-9)::INT) FILTER (side = 'serve') AS serve_zero_share
FROM stacked GROUP BY competitor, feature
