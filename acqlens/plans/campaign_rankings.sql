-- Per period, each paid campaign's ranks by volume, activation rate and LTV:CAC with its top-3 label.
WITH ex AS (
  SELECT DISTINCT expert_id, signup_date, signup_source, utm_campaign FROM experts WHERE expert_id IS NOT NULL
),
flags AS (
  SELECT expert_id,
    MAX(CASE WHEN event_name = 'first_engagement_completed' THEN 1 ELSE 0 END) AS engaged,
    MAX(CASE WHEN event_name = 'verification_rejected' THEN 1 ELSE 0 END) AS rej
  FROM funnel_events WHERE expert_id IS NOT NULL GROUP BY expert_id
),
ltv AS (
  SELECT expert_id, SUM(payout_amount) AS payout FROM engagements WHERE expert_id IS NOT NULL GROUP BY expert_id
),
base AS (
  SELECT e.*, date_trunc('quarter', e.signup_date) AS signup_quarter,
    'Q' || quarter(e.signup_date) || ' ' || year(e.signup_date) AS ql,
    CASE WHEN COALESCE(f.engaged, 0) = 1 AND COALESCE(f.rej, 0) = 0 THEN 1 ELSE 0 END AS is_activated,
    COALESCE(l.payout, 0) AS payout
  FROM ex e LEFT JOIN flags f USING (expert_id) LEFT JOIN ltv l USING (expert_id)
),
periods AS (
  SELECT 'All' AS time_period, * FROM base
  UNION ALL
  SELECT ql AS time_period, * FROM base WHERE ql IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
),
cb AS (
  SELECT time_period,
    CASE WHEN time_period = 'All' THEN NULL ELSE signup_quarter END AS signup_quarter,
    CASE WHEN time_period = 'All' THEN 'All' ELSE ql END AS quarter_label,
    signup_source AS channel, COALESCE(utm_campaign, '[untagged]') AS campaign_name,
    COUNT(expert_id) AS n, SUM(is_activated) AS a, SUM(payout) AS payouts
  FROM periods WHERE signup_source IN ('paid_search', 'paid_social', 'linkedin_outreach')
  GROUP BY ALL
),
spend_rows AS (
  SELECT campaign_name, 'All' AS time_period, spend_usd, impressions, clicks FROM daily_channel_spend
  UNION ALL
  SELECT campaign_name, 'Q' || quarter(date) || ' ' || year(date), spend_usd, impressions, clicks FROM daily_channel_spend
  WHERE 'Q' || quarter(date) || ' ' || year(date) IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
),
spend AS (
  SELECT campaign_name, time_period, SUM(spend_usd) AS spend, SUM(impressions) AS impr, SUM(clicks) AS clicks
  FROM spend_rows WHERE campaign_name IS NOT NULL GROUP BY ALL
),
combined AS (
  SELECT b.*, COALESCE(s.spend, 0) AS spend, COALESCE(s.impr, 0) AS impr, COALESCE(s.clicks, 0) AS clicks
  FROM cb b LEFT JOIN spend s ON s.campaign_name = b.campaign_name AND s.time_period = b.time_period
),
scored AS (
  SELECT *,
    round((100.0::DOUBLE * a / n)::DECIMAL(38,9), 2) AS rate,
    round((payouts::DOUBLE / NULLIF(a, 0)::DOUBLE)::DECIMAL(38,9), 2) AS avg_ltv,
    spend::DOUBLE / NULLIF(a, 0)::DOUBLE AS cac_raw,
    CASE WHEN n >= 100 THEN round((100.0::DOUBLE * a / n)::DECIMAL(38,9), 2)::DOUBLE ELSE -1.0 END AS score_rate,
    CASE WHEN spend > 0 AND a > 0 THEN payouts::DOUBLE / spend::DOUBLE ELSE -1.0 END AS score_ltv
  FROM combined
),
ranked AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY time_period ORDER BY n DESC, channel, campaign_name) AS r_vol,
    ROW_NUMBER() OVER (PARTITION BY time_period ORDER BY score_rate DESC, channel, campaign_name) AS r_rate,
    ROW_NUMBER() OVER (PARTITION BY time_period ORDER BY score_ltv DESC, channel, campaign_name) AS r_ltv
  FROM scored
),
report AS (
SELECT time_period, signup_quarter, quarter_label, channel, campaign_name,
  n::BIGINT AS total_signups, a::BIGINT AS activated_count, rate::DOUBLE AS activation_rate_pct,
  spend::DECIMAL(28,2) AS total_spend,
  round((spend::DOUBLE / n::DOUBLE)::DECIMAL(38,9), 2)::DOUBLE AS cost_per_signup,
  round(cac_raw::DECIMAL(38,9), 2)::DOUBLE AS cost_per_activated,
  avg_ltv::DOUBLE AS avg_ltv_per_activated,
  CASE WHEN spend > 0 AND a > 0 THEN round((avg_ltv::DOUBLE / cac_raw)::DECIMAL(38,9), 2)::DOUBLE END AS ltv_cac_ratio,
  impr::BIGINT AS total_impressions, clicks::BIGINT AS total_clicks,
  round((100.0::DOUBLE * clicks / NULLIF(impr, 0))::DECIMAL(38,9), 2)::DOUBLE AS ctr_pct,
  r_vol::BIGINT AS rank_by_volume, r_rate::BIGINT AS rank_by_activation_rate, r_ltv::BIGINT AS rank_by_ltv_cac,
  CASE WHEN r_vol <= 3 THEN 'Top 3 by volume'
       WHEN r_rate <= 3 AND n >= 100 THEN 'Top 3 by activation rate'
       WHEN r_ltv <= 3 THEN 'Top 3 by LTV:CAC' END AS top_campaign_flag
FROM ranked
)
SELECT time_period, channel, campaign_name, rank_by_volume, rank_by_activation_rate, rank_by_ltv_cac, top_campaign_flag FROM report
