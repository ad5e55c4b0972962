SELECT src_ord, time_key, day(time_key)::INT AS day_of_month,
    (isodow(time_key) - 1)::INT AS day_of_week, month(time_key)::INT AS month,
    (holiday_date IS NOT NULL)::INT AS holiday_flag
FROM price_history LEFT JOIN national_holidays ON holiday_date = time_key
