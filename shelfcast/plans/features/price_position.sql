SELECT competitor, sku, time_key, pvp_was,
    least(coalesce(pvp_was_peer, 1e12), coalesce(pvp_was_chain, 1e12)) AS rival_min,
    greatest(coalesce(pvp_was_peer, 1e12), coalesce(pvp_was_chain, 1e12)) AS rival_max,
    ((pvp_was < rival_min) IS TRUE)::INT AS is_cheapest,
    ((pvp_was > rival_max) IS TRUE)::INT AS is_most_expensive,
    ((pvp_was < coalesce(pvp_was_peer, 1e12)) IS TRUE)::INT AS is_cheaper_than_peer,
    ((pvp_was < coalesce(pvp_was_chain, 1e12)) IS TRUE)::INT AS is_cheaper_than_chain,
    CASE WHEN isfinite(pvp_was) AND isfinite(pvp_was_peer) AND isfinite(pvp_was_chain)
        THEN 1 + (pvp_was_peer < pvp_was)::INT + (pvp_was_chain < pvp_was)::INT
        ELSE 3 END AS price_rank
FROM rival_prices
