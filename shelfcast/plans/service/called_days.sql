SELECT DISTINCT sku, strptime(time_key::VARCHAR, '%Y%m%d')::DATE AS day
FROM parse_forecast_calls WHERE error IS NULL
