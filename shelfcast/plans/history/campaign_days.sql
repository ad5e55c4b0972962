SELECT competitor, time_key, chain_campaign,
    coalesce(list_position(['C1', 'C2', 'A1', 'A2', 'A3'], chain_campaign), 0) AS campaign_type,
    n_campaigns
FROM campaign_winners
