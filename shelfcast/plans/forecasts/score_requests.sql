SELECT seq, f.* FROM valid_requests JOIN asked_day_forecasts f USING (sku, time_key)
