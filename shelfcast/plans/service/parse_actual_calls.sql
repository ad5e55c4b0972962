SELECT * EXCLUDE (sent_at, endpoint) FROM checked_calls WHERE endpoint = '/actual_prices/'
