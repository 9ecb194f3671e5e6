-- Days between consecutive funnel stages per period and signup source: experts, median and p90.
WITH ex AS (SELECT DISTINCT expert_id, signup_date, signup_source FROM experts WHERE expert_id IS NOT NULL),
t AS (
  SELECT expert_id,
    MIN(CASE WHEN event_name = 'signup' THEN event_timestamp END) AS t1,
    MIN(CASE WHEN event_name = 'profile_started' THEN event_timestamp END) AS t2,
    MIN(CASE WHEN event_name = 'profile_completed' THEN event_timestamp END) AS t3,
    MIN(CASE WHEN event_name = 'verification_submitted' THEN event_timestamp END) AS t4,
    MIN(CASE WHEN event_name = 'verification_approved' THEN event_timestamp END) AS t5,
    MIN(CASE WHEN event_name = 'first_engagement_completed' THEN event_timestamp END) AS t6
  FROM funnel_events WHERE expert_id IS NOT NULL GROUP BY expert_id
),
f AS (
  SELECT ex.signup_source, t.*, 'Q' || quarter(ex.signup_date) || ' ' || year(ex.signup_date) AS ql
  FROM ex JOIN t USING (expert_id)
),
p AS (
  SELECT 'All' AS time_period, * FROM f
  UNION ALL
  SELECT ql AS time_period, * FROM f WHERE ql IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
),
d AS (
  SELECT time_period, signup_source, 2 AS sort_order, 'Signup -> Profile Started' AS transition, t1 AS a, t2 AS b FROM p
  UNION ALL SELECT time_period, signup_source, 3, 'Profile Started -> Profile Completed', t2, t3 FROM p
  UNION ALL SELECT time_period, signup_source, 4, 'Profile Completed -> Verification Submitted', t3, t4 FROM p
  UNION ALL SELECT time_period, signup_source, 5, 'Verification Submitted -> Verified', t4, t5 FROM p
  UNION ALL SELECT time_period, signup_source, 6, 'Verified -> Activated', t5, t6 FROM p
),
days AS (
  SELECT time_period, signup_source, sort_order, transition,
    date_diff('microsecond', a, b)::DOUBLE / 1000000.0::DOUBLE / 86400.0::DOUBLE AS days
  FROM d WHERE a IS NOT NULL AND b IS NOT NULL
)
SELECT time_period, signup_source, sort_order::INTEGER AS sort_order, transition, COUNT(*)::BIGINT AS experts,
  quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days
FROM days GROUP BY time_period, signup_source, sort_order, transition
