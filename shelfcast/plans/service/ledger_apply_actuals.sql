SELECT l.* REPLACE (
        coalesce(r.pvp_is_competitora_actual, l.pvp_is_competitora_actual)
            AS pvp_is_competitora_actual,
        coalesce(r.pvp_is_competitorb_actual, l.pvp_is_competitorb_actual)
            AS pvp_is_competitorb_actual),
    seq AS actual_seq
FROM forecast_prices l LEFT JOIN valid_reports r USING (sku, time_key)
QUALIFY row_number() OVER (PARTITION BY l.sku, l.time_key ORDER BY seq DESC) = 1
