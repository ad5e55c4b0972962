SELECT DISTINCT competitor, start_date, end_date, chain_campaign
FROM campaign_history
WHERE competitor IS NOT NULL AND chain_campaign IS NOT NULL AND start_date <= end_date
