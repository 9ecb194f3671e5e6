-- Campaign tags of a channel that differ only in letter case or surrounding spaces, per spelling.
WITH ex AS (
  SELECT DISTINCT expert_id, signup_source, utm_campaign FROM experts WHERE expert_id IS NOT NULL
),
stacked AS (
  SELECT signup_source AS channel, utm_campaign AS campaign_name, 1 AS signup, 0 AS spend_row,
    0::DECIMAL(28,2) AS spend
  FROM ex WHERE utm_campaign IS NOT NULL
  UNION ALL
  SELECT channel, campaign_name, 0, 1, COALESCE(spend_usd, 0)::DECIMAL(28,2)
  FROM daily_channel_spend WHERE campaign_name IS NOT NULL
),
per_spelling AS (
  SELECT channel, campaign_name, SUM(signup)::BIGINT AS signups, SUM(spend_row)::BIGINT AS spend_rows,
    SUM(spend)::DECIMAL(28,2) AS spend_usd, lower(trim(campaign_name)) AS normalized_tag
  FROM stacked GROUP BY channel, campaign_name
),
counted AS (
  SELECT *, (COUNT(*) OVER (PARTITION BY channel, normalized_tag))::BIGINT AS variant_count FROM per_spelling
)
SELECT channel, normalized_tag, campaign_name, variant_count, signups, spend_rows, spend_usd
FROM counted WHERE variant_count > 1
