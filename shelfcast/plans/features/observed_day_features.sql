-- The features of every day on which a competitor has a row, priced or not.
WITH first_rows AS (
    SELECT competitor, sku, time_key, min(src_ord) AS src_ord FROM price_observations GROUP BY ALL
)
SELECT f.competitor, f.sku, f.time_key, r.pvp_was, day_of_month, day_of_week, month, holiday_flag,
    leaflet, campaign_active, campaign_type, coalesce(structure_level_2, 0) AS structure_level_2,
    rolling_std_7, rolling_std_14, rolling_std_30,
    coalesce(pvp_was_peer, 0) AS pvp_was_peer, coalesce(delta_price_peer, 0) AS delta_price_peer,
    peer_price_missing,
    coalesce(pvp_was_chain, 0) AS pvp_was_chain, coalesce(delta_price_chain, 0) AS delta_price_chain,
    chain_price_missing,
    lag1_price_peer, lag7_price_peer,
    coalesce(delta_peer_lag1, 0) AS delta_peer_lag1, coalesce(delta_peer_lag7, 0) AS delta_peer_lag7,
    lag1_price_chain, lag7_price_chain,
    coalesce(delta_chain_lag1, 0) AS delta_chain_lag1,
    coalesce(delta_chain_lag7, 0) AS delta_chain_lag7,
    is_cheapest, is_most_expensive, is_cheaper_than_peer, is_cheaper_than_chain, price_rank
FROM first_rows f
JOIN rival_prices r USING (competitor, sku, time_key)
JOIN rival_lag_deltas USING (competitor, sku, time_key)
JOIN price_position USING (competitor, sku, time_key)
JOIN calendar_features USING (src_ord)
JOIN encode_leaflets USING (src_ord)
JOIN campaign_features USING (src_ord)
JOIN category_features USING (src_ord)
JOIN price_volatility USING (src_ord)
