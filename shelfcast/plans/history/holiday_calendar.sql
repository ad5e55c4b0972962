WITH touched AS (
    SELECT year(time_key) AS y FROM product_prices
    UNION SELECT year(day) FROM dated_requests
)
SELECT * FROM national_holidays
WHERE year(holiday_date) BETWEEN (SELECT min(y) FROM touched) AND (SELECT max(y) FROM touched)
