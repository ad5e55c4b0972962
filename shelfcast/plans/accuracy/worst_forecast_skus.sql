SELECT competitor, structure_level_2,
    (row_number() OVER (
        PARTITION BY competitor, structure_level_2 ORDER BY round(mae, 6) DESC, sku))::INT
        AS error_rank,
    sku, n_pairs, mae
FROM (
    SELECT competitor, structure_level_2, sku, count(*) AS n_pairs, avg(abs(error)) AS mae
    FROM ledger_pairs GROUP BY ALL
)
QUALIFY error_rank <= 10
