-- The holidays of all four-digit years, with Easter by the anonymous Gregorian algorithm.
WITH easter AS (
    SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c,
        (19 * a + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
        (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
        h + l - 7 * ((a + 11 * h + 22 * l) // 451) + 114 AS n,
        make_date(y, n // 31, n % 31 + 1) AS sunday
    FROM range(1000, 10000) years(y)
), dates AS (
    SELECT unnest([make_date(y, 1, 1), sunday - 2, sunday, make_date(y, 4, 25), make_date(y, 5, 1),
        make_date(y, 6, 10), make_date(y, 8, 15), make_date(y, 12, 8), make_date(y, 12, 25)])
        AS holiday_date
    FROM easter
    UNION ALL
    SELECT unnest([sunday + 60, make_date(y, 10, 5), make_date(y, 11, 1), make_date(y, 12, 1)])
    FROM easter WHERE y NOT BETWEEN 2013 AND 2015
)
SELECT holiday_date, count(*)::INT AS n_holidays FROM dates GROUP BY holiday_date
