SELECT * FROM actual_prices
WHERE sku IS NOT NULL AND time_key IS NOT NULL
    AND isfinite(pvp_is_competitora_actual) AND isfinite(pvp_is_competitorb_actual)
