-- asked_days := days_of_both_runs
WITH inserted AS (
    SELECT f.*, run AS forecast_run, seq AS forecast_seq, place
    FROM calls_of_both_runs
    ANTI JOIN forecast_prices USING (sku, time_key)
    JOIN asked_day_forecasts f USING (sku, time_key)
    WHERE NOT is_report
    QUALIFY place = min(place) OVER (PARTITION BY f.sku, f.time_key)
), opened AS (
    SELECT *, 0 AS place FROM forecast_prices UNION ALL BY NAME SELECT * FROM inserted
)
SELECT l.* EXCLUDE (place) REPLACE (
        if(seq IS NULL, l.pvp_is_competitora_actual, c.pvp_is_competitora_actual)
            AS pvp_is_competitora_actual,
        if(seq IS NULL, l.pvp_is_competitorb_actual, c.pvp_is_competitorb_actual)
            AS pvp_is_competitorb_actual),
    run AS actual_run, seq AS actual_seq
FROM opened l
LEFT JOIN calls_of_both_runs c ON c.sku = l.sku AND c.time_key = l.time_key AND is_report
    AND c.place > l.place
QUALIFY row_number() OVER (PARTITION BY l.sku, l.time_key ORDER BY c.place DESC) = 1
