-- price_history := prices_with_deliveries
-- campaign_history := campaigns_with_deliveries
-- structure_history := structures_with_deliveries
SELECT seq, competitor, sku, time_key, campaign_type, structure_level_2, pvp_was_peer,
    pvp_was_chain, forecast
FROM request_forecasts
