-- asked_days := called_days
WITH opened AS (
    SELECT *, NULL::BIGINT AS forecast_seq FROM forecast_prices
    UNION ALL
    SELECT sku, time_key, pvp_is_competitora, pvp_is_competitorb, NULL, NULL, seq
    FROM forecast_batch WHERE inserted
)
SELECT l.* REPLACE (
        if(seq IS NULL, l.pvp_is_competitora_actual, c.pvp_is_competitora_actual)
            AS pvp_is_competitora_actual,
        if(seq IS NULL, l.pvp_is_competitorb_actual, c.pvp_is_competitorb_actual)
            AS pvp_is_competitorb_actual),
    seq AS actual_seq
FROM opened l
LEFT JOIN parse_actual_calls c ON c.sku = l.sku AND c.time_key = l.time_key
    AND coalesce(seq > forecast_seq, true)
QUALIFY row_number() OVER (PARTITION BY l.sku, l.time_key ORDER BY seq DESC) = 1
