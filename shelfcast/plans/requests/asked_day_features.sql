-- Each unobserved day is worked out alone, against its own copy of the series.
WITH asked AS (
    SELECT * FROM asked_days JOIN rivalries ON true
), unobserved AS (
    SELECT * FROM asked a
    ANTI JOIN daily_prices d ON d.competitor = a.competitor AND d.sku = a.sku AND d.time_key = a.day
), copies AS (
    SELECT competitor, sku, day, finite_price AS x,
        CASE WHEN time_key < day THEN row_number() OVER (
            PARTITION BY competitor, sku, day, time_key < day ORDER BY time_key DESC, src_ord DESC)
        END AS back
    FROM unobserved LEFT JOIN price_observations USING (competitor, sku)
), deviations AS (
    SELECT competitor, sku, day,
        coalesce(stddev_samp(x) FILTER (back > 0), stddev_samp(x), 0) AS fallback,
        coalesce(stddev_samp(x) FILTER (back < 7), fallback) AS std_7,
        coalesce(stddev_samp(x) FILTER (back < 14), fallback) AS std_14,
        coalesce(stddev_samp(x) FILTER (back < 30), fallback) AS std_30
    FROM copies GROUP BY competitor, sku, day
), carried AS (
    SELECT competitor, sku, day,
        arg_max(pvp_was_peer, time_key) FILTER (time_key < day) AS old_peer,
        arg_max(pvp_was_chain, time_key) FILTER (time_key < day) AS old_chain
    FROM unobserved LEFT JOIN rival_prices USING (competitor, sku) GROUP BY competitor, sku, day
), quotes AS (
    SELECT competitor AS seller, sku, time_key, d.pvp_was AS price, lag1_price, lag7_price
    FROM daily_prices d JOIN price_lags USING (competitor, sku, time_key)
)
SELECT f.* EXCLUDE (pvp_was)
FROM observed_day_features f JOIN asked_days a ON a.sku = f.sku AND a.day = f.time_key
UNION ALL
SELECT u.competitor, u.sku, u.day, day(u.day)::INT, (isodow(u.day) - 1)::INT, month(u.day)::INT,
    (holiday_date IS NOT NULL)::INT, 0, (chain_campaign IS NOT NULL)::INT,
    coalesce(campaign_type, 0), coalesce(structure_level_2, 0), std_7, std_14, std_30,
    coalesce(p.price, old_peer, 0), 0, (coalesce(p.price, old_peer) IS NULL)::INT,
    coalesce(c.price, old_chain, 0), 0, (coalesce(c.price, old_chain) IS NULL)::INT,
    coalesce(p.lag1_price, 0), coalesce(p.lag7_price, 0), 0, 0,
    coalesce(c.lag1_price, 0), coalesce(c.lag7_price, 0), 0, 0,
    0, 0, 0, 0, 3
FROM unobserved u
JOIN deviations USING (competitor, sku, day)
JOIN carried USING (competitor, sku, day)
LEFT JOIN quotes p ON p.seller = u.peer AND p.sku = u.sku AND p.time_key = u.day
LEFT JOIN quotes c ON c.seller = u.chain AND c.sku = u.sku AND c.time_key = u.day
LEFT JOIN national_holidays ON holiday_date = u.day
LEFT JOIN campaign_days k ON k.competitor = u.competitor AND k.time_key = u.day
LEFT JOIN product_categories s ON s.sku = u.sku
