-- Every spend row with the first issue that stops it being attributed or summed.
SELECT date, channel, campaign_name, spend_usd, impressions, clicks,
  CASE WHEN campaign_name IS NULL THEN 'null_campaign'
       WHEN channel IS NULL OR channel NOT IN ('paid_search', 'paid_social', 'linkedin_outreach') THEN 'unknown_channel'
       WHEN spend_usd IS NULL THEN 'null_spend'
       WHEN spend_usd < 0 THEN 'negative_spend'
       WHEN impressions IS NULL OR clicks IS NULL THEN 'missing_traffic'
       WHEN clicks > impressions THEN 'clicks_exceed_impressions'
  END AS issue
FROM daily_channel_spend
