SELECT p.competitor, chain_campaign, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae
FROM ledger_pairs p
LEFT JOIN campaign_days c ON c.competitor = p.competitor AND c.time_key = p.day
WHERE day IS NOT NULL GROUP BY ALL
