SELECT sku, time_key,
    if(isnan(pvp_is_competitora), NULL, pvp_is_competitora) AS pvp_is_competitora,
    if(isnan(pvp_is_competitorb), NULL, pvp_is_competitorb) AS pvp_is_competitorb,
    if(isnan(pvp_is_competitora_actual), NULL, pvp_is_competitora_actual) AS pvp_is_competitora_actual,
    if(isnan(pvp_is_competitorb_actual), NULL, pvp_is_competitorb_actual) AS pvp_is_competitorb_actual
FROM forecast_prices
