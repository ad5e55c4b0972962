-- The valid calls of the bulk tables and then of the log, with their place in that one order.
SELECT *, row_number() OVER (ORDER BY run, seq, is_report) AS place FROM (
    SELECT 'bulk' AS run, false AS is_report, seq, sku, time_key FROM valid_requests
    UNION ALL BY NAME SELECT 'bulk' AS run, true AS is_report, * FROM valid_reports
    UNION ALL BY NAME SELECT 'calls' AS run, false AS is_report, * FROM parse_forecast_calls
    UNION ALL BY NAME SELECT 'calls' AS run, true AS is_report, * FROM parse_actual_calls
)
WHERE error IS NULL
