-- Combined signups, activations, payouts and spend of paid search and paid social per period.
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
channel_base AS (
  SELECT time_period, signup_source, COUNT(expert_id) AS n, SUM(is_activated) AS a, SUM(payout) AS payouts
  FROM periods GROUP BY time_period, signup_source
),
spend_rows AS (
  SELECT channel, 'All' AS time_period, spend_usd FROM daily_channel_spend
  UNION ALL
  SELECT channel, 'Q' || quarter(date) || ' ' || year(date), spend_usd FROM daily_channel_spend
  WHERE 'Q' || quarter(date) || ' ' || year(date) IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
),
spend AS (
  SELECT channel, time_period, COALESCE(SUM(spend_usd), 0) AS spend FROM spend_rows GROUP BY channel, time_period
),
combined AS (
  SELECT b.*, COALESCE(s.spend, 0) AS spend,
    round((b.payouts::DOUBLE / NULLIF(b.a, 0)::DOUBLE)::DECIMAL(38,9), 2) AS avg_payout,
    s.spend::DOUBLE / NULLIF(b.a, 0)::DOUBLE AS cac_raw
  FROM channel_base b LEFT JOIN spend s ON s.channel = b.signup_source AND s.time_period = b.time_period
),
report AS (
SELECT time_period, signup_source, n::BIGINT AS total_signups, a::BIGINT AS activated_count,
  a::DOUBLE / NULLIF(n, 0)::DOUBLE AS activation_rate_pct,
  payouts::DECIMAL(28,2) AS total_expert_payouts,
  avg_payout::DOUBLE AS avg_payout_per_activated_expert,
  spend::DECIMAL(28,2) AS total_spend_usd,
  CASE WHEN spend > 0 THEN round((spend::DOUBLE / NULLIF(n, 0)::DOUBLE)::DECIMAL(38,9), 2)::DOUBLE END AS cost_per_signup,
  CASE WHEN spend > 0 THEN round(cac_raw::DECIMAL(38,9), 2)::DOUBLE END AS cost_per_activated_expert,
  CASE WHEN spend > 0 AND a > 0 THEN round((avg_payout::DOUBLE / cac_raw)::DECIMAL(38,9), 2)::DOUBLE END AS ltv_cac_ratio,
  CASE WHEN signup_source IN ('paid_search', 'paid_social', 'linkedin_outreach') THEN 'Paid'
       WHEN signup_source IN ('organic', 'referral') THEN 'Organic/Earned'
       ELSE 'Unknown / Untracked' END AS channel_category
FROM combined
)
SELECT time_period, SUM(total_signups)::BIGINT AS total_signups, SUM(activated_count)::BIGINT AS activated_count,
  SUM(total_expert_payouts)::DECIMAL(28,2) AS total_expert_payouts, SUM(total_spend_usd)::DECIMAL(28,2) AS total_spend_usd,
  round((SUM(total_expert_payouts)::DOUBLE / NULLIF(SUM(total_spend_usd), 0)::DOUBLE)::DECIMAL(38,9), 2)::DOUBLE AS ltv_to_spend
FROM report WHERE signup_source IN ('paid_search', 'paid_social') GROUP BY time_period
