SELECT src_ord, competitor, time_key, (chain_campaign IS NOT NULL)::INT AS campaign_active,
    coalesce(campaign_type, 0) AS campaign_type
FROM price_history LEFT JOIN campaign_days USING (competitor, time_key)
