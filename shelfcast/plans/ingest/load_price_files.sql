WITH texts AS (
    SELECT *, cells[list_position(names, 'time_key')] AS day,
        cells[list_position(names, 'pvp_was')] AS price
    FROM csv_cells WHERE feed = 'prices'
), judged AS (
    SELECT *, CASE
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN day IS DISTINCT FROM strftime(try_strptime(day, '%Y-%m-%d'), '%Y-%m-%d') THEN 'bad_date'
        WHEN NOT regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'bad_number'
    END AS error
    FROM texts
)
SELECT file_name, line_no,
    CASE WHEN error IS NULL THEN cells[list_position(names, 'sku')] END AS sku,
    CASE WHEN error IS NULL THEN TRY_CAST(day AS DATE) END AS time_key,
    CASE WHEN error IS NULL THEN cells[list_position(names, 'competitor')] END AS competitor,
    CASE WHEN error IS NULL THEN TRY_CAST(price AS DOUBLE) END AS pvp_was,
    CASE WHEN error IS NULL THEN cells[list_position(names, 'leaflet')] END AS leaflet,
    error
FROM judged
