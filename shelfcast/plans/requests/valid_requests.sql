SELECT * FROM dated_requests WHERE sku IS NOT NULL
