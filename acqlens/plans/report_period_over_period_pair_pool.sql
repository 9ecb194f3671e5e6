-- Each calendar-year quarter against the preceding existing one, pooling only the two quarters compared.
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
q AS (
  SELECT quarter_label, signup_quarter, COUNT(expert_id) AS n, SUM(is_activated) AS a
  FROM base WHERE quarter_label IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
  GROUP BY quarter_label, signup_quarter
),
lagged AS (
  SELECT *, LAG(n) OVER w AS n0, LAG(a) OVER w AS a0 FROM q WINDOW w AS (ORDER BY signup_quarter)
),
z AS (
  SELECT *, (a::DOUBLE / n::DOUBLE - a0::DOUBLE / n0::DOUBLE)
    / NULLIF(sqrt(((a + a0)::DOUBLE / (n + n0)::DOUBLE) * (1.0::DOUBLE - (a + a0)::DOUBLE / (n + n0)::DOUBLE)
      * (1.0::DOUBLE / n + 1.0::DOUBLE / n0)), 0) AS z_raw
  FROM lagged
)
SELECT quarter_label, n::BIGINT AS total_signups, a::BIGINT AS total_activated,
  round((100.0::DOUBLE * a / n)::DECIMAL(38,9), 2)::DOUBLE AS activation_rate_pct,
  round(z_raw::DECIMAL(38,9), 2)::DOUBLE AS z_score,
  CASE WHEN abs(z_raw) > 1.96 THEN 'Significant (95% CI)' ELSE 'Not significant' END AS significance_flag
FROM z
