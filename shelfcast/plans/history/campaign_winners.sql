SELECT *, count(*) OVER (PARTITION BY competitor, time_key) AS n_campaigns
FROM (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS time_key
    FROM complete_campaigns
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY competitor, time_key ORDER BY start_date DESC, end_date DESC, chain_campaign DESC)
