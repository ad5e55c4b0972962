-- rivalries := chain_rivalries
SELECT sku, time_key, p.pvp_was,
    pvp_was_peer AS pvp_was_competitora, delta_price_peer AS delta_price_competitora,
    peer_price_missing AS competitora_price_missing,
    pvp_was_chain AS pvp_was_competitorb, delta_price_chain AS delta_price_competitorb,
    chain_price_missing AS competitorb_price_missing,
    lag1_price_peer AS lag1_price_competitora, lag7_price_peer AS lag7_price_competitora,
    delta_peer_lag1 AS delta_competitora_lag1, delta_peer_lag7 AS delta_competitora_lag7,
    lag1_price_chain AS lag1_price_competitorb, lag7_price_chain AS lag7_price_competitorb,
    delta_chain_lag1 AS delta_competitorb_lag1, delta_chain_lag7 AS delta_competitorb_lag7,
    is_cheapest, is_most_expensive, is_cheaper_than_peer AS is_cheaper_than_competitora,
    is_cheaper_than_chain AS is_cheaper_than_competitorb, price_rank
FROM rival_prices p
JOIN rival_lag_deltas USING (sku, time_key)
JOIN price_position USING (sku, time_key)
