SELECT * FROM observed_day_features WHERE pvp_was IS NOT NULL
