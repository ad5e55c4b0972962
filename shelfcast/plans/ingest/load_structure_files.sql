WITH texts AS (
    SELECT *, cells[list_position(names, 'structure_level_2')] AS code
    FROM csv_cells WHERE feed = 'structures'
), judged AS (
    SELECT *, CASE
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN code IS NULL THEN NULL
        WHEN NOT regexp_full_match(code, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            OR TRY_CAST(code AS BIGINT) IS NULL
            OR TRY_CAST(code AS DECIMAL(38, 18)) % 1 <> 0 THEN 'bad_number'
    END AS error
    FROM texts
)
SELECT file_name, line_no,
    CASE WHEN error IS NULL THEN cells[list_position(names, 'sku')] END AS sku,
    CASE WHEN error IS NULL THEN TRY_CAST(code AS BIGINT) END AS structure_level_2,
    error
FROM judged
