WITH carried AS (
    SELECT o.competitor, o.sku, o.time_key, o.pvp_was,
        last_value(p.pvp_was IGNORE NULLS) OVER series AS peer,
        last_value(c.pvp_was IGNORE NULLS) OVER series AS chain
    FROM daily_prices o
    JOIN rivalries r ON r.competitor = o.competitor
    LEFT JOIN daily_prices p ON p.competitor = r.peer AND p.sku = o.sku AND p.time_key = o.time_key
    LEFT JOIN daily_prices c ON c.competitor = r.chain AND c.sku = o.sku AND c.time_key = o.time_key
    WINDOW series AS (PARTITION BY o.competitor, o.sku ORDER BY o.time_key)
)
SELECT competitor, sku, time_key, pvp_was,
    peer AS pvp_was_peer, nullif(pvp_was - coalesce(peer, 0), 'nan') AS delta_price_peer,
    (peer IS NULL)::INT AS peer_price_missing,
    chain AS pvp_was_chain, nullif(pvp_was - coalesce(chain, 0), 'nan') AS delta_price_chain,
    (chain IS NULL)::INT AS chain_price_missing
FROM carried
