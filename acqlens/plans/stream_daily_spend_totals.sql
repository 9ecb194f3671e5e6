-- Spend, impressions, clicks and rows per day and channel once every spend row has streamed in.
SELECT date, channel,
  COALESCE(SUM(spend_usd), 0)::DECIMAL(28,2) AS spend_usd,
  COALESCE(SUM(impressions), 0)::BIGINT AS impressions,
  COALESCE(SUM(clicks), 0)::BIGINT AS clicks,
  COUNT(*)::BIGINT AS row_count
FROM daily_channel_spend GROUP BY date, channel
