-- Signups of the calendar-year quarters, their activations and the unrounded pooled rate.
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
)
SELECT COUNT(expert_id)::BIGINT AS signups, COALESCE(SUM(is_activated), 0)::BIGINT AS activated,
  COALESCE(SUM(is_activated), 0)::DOUBLE / NULLIF(COUNT(expert_id), 0)::DOUBLE AS pooled_rate
FROM base WHERE quarter_label IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
