WITH texts AS (
    SELECT *, cells[list_position(names, 'start_date')] AS opens,
        cells[list_position(names, 'end_date')] AS closes
    FROM csv_cells WHERE feed = 'campaigns'
), judged AS (
    SELECT *, CASE
        WHEN NOT well_shaped THEN 'bad_shape'
        WHEN opens IS DISTINCT FROM strftime(try_strptime(opens, '%Y-%m-%d'), '%Y-%m-%d')
            OR closes IS DISTINCT FROM strftime(try_strptime(closes, '%Y-%m-%d'), '%Y-%m-%d')
            THEN 'bad_date'
    END AS error
    FROM texts
)
SELECT file_name, line_no,
    CASE WHEN error IS NULL THEN cells[list_position(names, 'competitor')] END AS competitor,
    CASE WHEN error IS NULL THEN TRY_CAST(opens AS DATE) END AS start_date,
    CASE WHEN error IS NULL THEN TRY_CAST(closes AS DATE) END AS end_date,
    CASE WHEN error IS NULL THEN cells[list_position(names, 'chain_campaign')] END AS chain_campaign,
    error
FROM judged
