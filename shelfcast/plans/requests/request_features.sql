SELECT seq, competitor, r.sku, r.time_key, f.* EXCLUDE (competitor, sku, time_key)
FROM valid_requests r JOIN asked_day_features f ON f.sku = r.sku AND f.time_key = r.day
