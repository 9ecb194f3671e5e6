-- Spend, impressions and clicks per campaign name across channels, over every date and per quarter.
WITH spend_rows AS (
  SELECT campaign_name, 'All' AS time_period, spend_usd, impressions, clicks FROM daily_channel_spend
  UNION ALL
  SELECT campaign_name, 'Q' || quarter(date) || ' ' || year(date), spend_usd, impressions, clicks FROM daily_channel_spend
  WHERE 'Q' || quarter(date) || ' ' || year(date) IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
)
SELECT campaign_name, time_period, COALESCE(SUM(spend_usd), 0)::DECIMAL(28,2) AS total_spend,
  COALESCE(SUM(impressions), 0)::BIGINT AS total_impressions, COALESCE(SUM(clicks), 0)::BIGINT AS total_clicks
FROM spend_rows GROUP BY campaign_name, time_period
