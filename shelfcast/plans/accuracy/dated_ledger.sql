SELECT *, try_strptime(time_key::VARCHAR, '%Y%m%d')::DATE AS day
FROM forecast_prices WHERE time_key BETWEEN 10000000 AND 99999999 AND day IS NOT NULL
