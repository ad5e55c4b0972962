SELECT competitor, start_date, end_date, chain_campaign FROM chain_campaigns
UNION ALL
SELECT competitor, start_date, end_date, chain_campaign FROM load_campaign_files WHERE error IS NULL
