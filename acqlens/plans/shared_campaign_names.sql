-- Campaign names used by two or more channels, with the channels and their combined spend.
SELECT campaign_name, list_sort(list(DISTINCT channel)) AS channels, COUNT(DISTINCT channel)::BIGINT AS channel_count,
  SUM(spend_usd)::DECIMAL(28,2) AS total_spend_usd
FROM daily_channel_spend WHERE campaign_name IS NOT NULL
GROUP BY campaign_name HAVING COUNT(DISTINCT channel) >= 2
