SELECT seq, sku, time_key, error FROM checked_calls WHERE endpoint = '/forecast_prices/'
