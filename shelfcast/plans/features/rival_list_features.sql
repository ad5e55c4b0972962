WITH lists(competitor, rival) AS (VALUES
    ('competitorA', 'chain'), ('competitorA', 'competitorB'), ('competitorA', 'competitorC'),
    ('competitorB', 'chain')
), paired AS (
    SELECT o.competitor, o.sku, o.time_key, rival, o.pvp_was,
        last_value(r.pvp_was IGNORE NULLS) OVER (
            PARTITION BY o.competitor, o.sku, rival ORDER BY o.time_key) AS rival_price,
        coalesce(l.lag1_price, 0) AS lag1_price, coalesce(l.lag7_price, 0) AS lag7_price
    FROM daily_prices o
    JOIN lists USING (competitor)
    LEFT JOIN daily_prices r ON r.competitor = rival AND r.sku = o.sku AND r.time_key = o.time_key
    LEFT JOIN price_lags l ON l.competitor = rival AND l.sku = o.sku AND l.time_key = o.time_key
)
SELECT competitor, sku, time_key, rival, pvp_was, rival_price,
    nullif(pvp_was - coalesce(rival_price, 0), 'nan') AS delta_price,
    (rival_price IS NULL)::INT AS price_missing, lag1_price, lag7_price,
    nullif(pvp_was - lag1_price, 'nan') AS delta_lag1,
    nullif(pvp_was - lag7_price, 'nan') AS delta_lag7,
    ((pvp_was < coalesce(rival_price, 1e12)) IS TRUE)::INT AS is_cheaper,
    (bool_and((pvp_was < coalesce(rival_price, 1e12)) IS TRUE) OVER listed)::INT AS is_cheapest,
    (bool_and((pvp_was > coalesce(rival_price, 1e12)) IS TRUE) OVER listed)::INT
        AS is_most_expensive,
    (1 + CASE WHEN bool_and((isfinite(pvp_was) AND isfinite(rival_price)) IS TRUE) OVER listed
        THEN count(*) FILTER (rival_price < pvp_was) OVER listed
        ELSE count(*) OVER listed END)::INT AS price_rank
FROM paired
WINDOW listed AS (PARTITION BY competitor, sku, time_key)
