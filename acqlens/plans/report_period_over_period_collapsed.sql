-- The quarterly comparison with one overall row; only quarter rows are compared with each other.
WITH ex AS (
  SELECT DISTINCT expert_id, signup_date, signup_source FROM experts WHERE expert_id IS NOT NULL
),
flags AS (
  SELECT expert_id,
    MAX(CASE WHEN event_name = 'first_engagement_completed' THEN 1 ELSE 0 END) AS engaged,
    MAX(CASE WHEN event_name = 'verification_rejected' THEN 1 ELSE 0 END) AS rej,
    MIN(CASE WHEN event_name = 'first_engagement_completed' THEN event_timestamp END) AS activated_at
  FROM funnel_events WHERE expert_id IS NOT NULL GROUP BY expert_id
),
base AS (
  SELECT e.expert_id, e.signup_source, date_trunc('quarter', e.signup_date) AS signup_quarter,
    'Q' || quarter(e.signup_date) || ' ' || year(e.signup_date) AS quarter_label,
    CASE WHEN COALESCE(f.engaged, 0) = 1 AND COALESCE(f.rej, 0) = 0 THEN 1 ELSE 0 END AS is_activated,
    CASE WHEN COALESCE(f.engaged, 0) = 1 AND COALESCE(f.rej, 0) = 0
      THEN date_diff('microsecond', e.signup_date, f.activated_at)::DOUBLE / 1000000.0::DOUBLE / 86400.0::DOUBLE END AS days
  FROM ex e LEFT JOIN flags f USING (expert_id)
),
stats AS (
  SELECT 'All' AS time_period, NULL::TIMESTAMP AS signup_quarter, 'All' AS quarter_label,
    COUNT(expert_id) AS n, SUM(is_activated) AS a,
    round((100.0::DOUBLE * SUM(is_activated) / COUNT(expert_id))::DECIMAL(38,9), 2) AS rate,
    round(AVG(days) FILTER (WHERE is_activated = 1)::DECIMAL(38,9), 1) AS avg_days
  FROM base
  UNION ALL
  SELECT quarter_label, signup_quarter, quarter_label,
    COUNT(expert_id), SUM(is_activated),
    round((100.0::DOUBLE * SUM(is_activated) / COUNT(expert_id))::DECIMAL(38,9), 2),
    round(AVG(days) FILTER (WHERE is_activated = 1)::DECIMAL(38,9), 1)
  FROM base WHERE quarter_label IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
  GROUP BY quarter_label, signup_quarter
),
pool AS (
  SELECT SUM(is_activated)::DOUBLE / NULLIF(COUNT(expert_id), 0)::DOUBLE AS p
  FROM base WHERE quarter_label IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
),
lagged AS (
  SELECT s.*, pool.p,
    CASE WHEN time_period <> 'All' THEN LAG(n) OVER w END AS n0,
    CASE WHEN time_period <> 'All' THEN LAG(rate) OVER w END AS rate0,
    CASE WHEN time_period <> 'All' THEN LAG(avg_days) OVER w END AS days0
  FROM stats s, pool
  WINDOW w AS (PARTITION BY time_period = 'All' ORDER BY signup_quarter ASC NULLS LAST)
),
z AS (
  SELECT *, ((rate / 100 - rate0 / 100)::DOUBLE
    / NULLIF(sqrt(p * (1.0::DOUBLE - p) * (1.0::DOUBLE / n + 1.0::DOUBLE / NULLIF(n0, 0))), 0)) AS z_raw
  FROM lagged
)
SELECT time_period, signup_quarter, quarter_label, n::BIGINT AS total_signups, a::BIGINT AS total_activated,
  rate::DOUBLE AS activation_rate_pct, avg_days::DOUBLE AS avg_days_to_activate,
  round((100.0::DOUBLE * (n - n0) / NULLIF(n0, 0))::DECIMAL(38,9), 1)::DOUBLE AS signups_pct_change,
  (rate - rate0)::DOUBLE AS activation_rate_ppt_change,
  (avg_days - days0)::DOUBLE AS avg_days_change,
  round(z_raw::DECIMAL(38,9), 2)::DOUBLE AS z_score,
  CASE WHEN abs(z_raw) > 1.96 THEN 'Significant (95% CI)' ELSE 'Not significant' END AS significance_flag
FROM z
