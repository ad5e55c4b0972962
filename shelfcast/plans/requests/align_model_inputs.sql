SELECT seq, competitor, input_no, feature, input_value
FROM valid_requests r JOIN model_inputs i ON i.sku = r.sku AND i.time_key = r.day
