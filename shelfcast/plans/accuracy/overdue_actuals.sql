WITH due AS (
    SELECT sku, day, today,
        coalesce(isnan(pvp_is_competitora_actual), true)
            OR coalesce(isnan(pvp_is_competitorb_actual), true) AS overdue
    FROM dated_ledger JOIN (SELECT max(time_key) AS today FROM product_prices) ON day <= today
)
SELECT sku, count(*) AS n_due, count(*) FILTER (overdue) AS n_overdue,
    min(day) FILTER (overdue) AS oldest_overdue, (today - oldest_overdue)::INT AS days_waiting
FROM due GROUP BY sku, today HAVING bool_or(overdue)
