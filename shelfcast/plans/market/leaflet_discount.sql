WITH marked AS (
    SELECT *, coalesce(leaflet IN ('themed', 'weekly', 'short'), false) AS is_offer FROM shelf_prices
)
SELECT o.competitor, o.category AS structure_level_2, o.leaflet, count(*) AS n_offers,
    count(*) FILTER (o.price < r.price) AS n_real_cuts, avg(o.price / r.price) AS mean_ratio
FROM (SELECT * FROM marked WHERE is_offer) o
ASOF JOIN (SELECT * FROM marked WHERE NOT is_offer) r
    ON r.competitor = o.competitor AND r.sku = o.sku AND o.time_key > r.time_key
GROUP BY ALL
