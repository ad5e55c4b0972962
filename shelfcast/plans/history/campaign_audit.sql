WITH copies AS (
    SELECT competitor, start_date, end_date, chain_campaign, count(*) AS n_copies
    FROM chain_campaigns GROUP BY ALL
), wins AS (
    SELECT competitor, start_date, end_date, chain_campaign,
        count(DISTINCT time_key) AS days, count(src_ord) AS marked
    FROM campaign_winners LEFT JOIN product_prices USING (competitor, time_key) GROUP BY ALL
)
SELECT copies.*, coalesce(days, 0) AS days_won, coalesce(marked, 0) AS n_price_rows,
    CASE
        WHEN competitor IS NULL OR start_date IS NULL OR end_date IS NULL
            OR chain_campaign IS NULL THEN 'incomplete'
        WHEN end_date < start_date THEN 'reversed'
        WHEN days IS NULL THEN 'hidden'
        WHEN days <= end_date - start_date THEN 'partly_hidden'
        ELSE 'ok'
    END AS status
FROM copies LEFT JOIN wins USING (competitor, start_date, end_date, chain_campaign)
