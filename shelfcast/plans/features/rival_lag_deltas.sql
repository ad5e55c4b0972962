SELECT o.competitor, o.sku, o.time_key, o.pvp_was,
    coalesce(p.lag1_price, 0) AS lag1_price_peer, coalesce(p.lag7_price, 0) AS lag7_price_peer,
    nullif(o.pvp_was - lag1_price_peer, 'nan') AS delta_peer_lag1,
    nullif(o.pvp_was - lag7_price_peer, 'nan') AS delta_peer_lag7,
    coalesce(c.lag1_price, 0) AS lag1_price_chain, coalesce(c.lag7_price, 0) AS lag7_price_chain,
    nullif(o.pvp_was - lag1_price_chain, 'nan') AS delta_chain_lag1,
    nullif(o.pvp_was - lag7_price_chain, 'nan') AS delta_chain_lag7
FROM daily_prices o
JOIN rivalries r ON r.competitor = o.competitor
LEFT JOIN price_lags p ON p.competitor = r.peer AND p.sku = o.sku AND p.time_key = o.time_key
LEFT JOIN price_lags c ON c.competitor = r.chain AND c.sku = o.sku AND c.time_key = o.time_key
