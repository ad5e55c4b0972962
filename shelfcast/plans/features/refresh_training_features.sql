-- price_history := prices_with_deliveries
SELECT *, NOT EXISTS (
    SELECT 1 FROM product_prices p
    WHERE p.competitor = t.competitor AND p.sku = t.sku AND p.time_key = t.time_key
        AND NOT isnan(p.pvp_was)
) AS is_new
FROM training_features t
