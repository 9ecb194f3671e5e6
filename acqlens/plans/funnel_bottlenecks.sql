-- The five funnel steps of each period ranked by experts lost, largest first.
WITH ex AS (
  SELECT DISTINCT expert_id, signup_date FROM experts WHERE expert_id IS NOT NULL
),
flags AS (
  SELECT expert_id,
    MAX(CASE WHEN event_name = 'signup' THEN 1 ELSE 0 END) AS s1,
    MAX(CASE WHEN event_name = 'profile_started' THEN 1 ELSE 0 END) AS s2,
    MAX(CASE WHEN event_name = 'profile_completed' THEN 1 ELSE 0 END) AS s3,
    MAX(CASE WHEN event_name = 'verification_submitted' THEN 1 ELSE 0 END) AS s4,
    MAX(CASE WHEN event_name = 'verification_approved' THEN 1 ELSE 0 END) AS s5,
    MAX(CASE WHEN event_name = 'first_engagement_completed' THEN 1 ELSE 0 END) AS s6,
    MAX(CASE WHEN event_name = 'verification_rejected' THEN 1 ELSE 0 END) AS rej
  FROM funnel_events WHERE expert_id IS NOT NULL GROUP BY expert_id
),
per_expert AS (
  SELECT ex.*, 'Q' || quarter(signup_date) || ' ' || year(signup_date) AS ql,
    COALESCE(s1, 0) s1, COALESCE(s2, 0) s2, COALESCE(s3, 0) s3, COALESCE(s4, 0) s4,
    COALESCE(s5, 0) s5, COALESCE(s6, 0) s6, COALESCE(rej, 0) rej
  FROM ex LEFT JOIN flags USING (expert_id)
),
periods AS (
  SELECT 'All' AS time_period, * FROM per_expert
  UNION ALL
  SELECT ql AS time_period, * FROM per_expert WHERE ql IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
),
counts AS (
  SELECT time_period, SUM(s1) c1, SUM(s2) c2, SUM(s3) c3, SUM(s4) c4,
    SUM(CASE WHEN rej = 0 THEN s5 ELSE 0 END) c5, SUM(CASE WHEN rej = 0 THEN s6 ELSE 0 END) c6
  FROM periods GROUP BY time_period
),
stages AS (
  SELECT time_period, st.sort_order::INTEGER AS sort_order, st.stage,
    (CASE st.sort_order WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 WHEN 4 THEN c4 WHEN 5 THEN c5 ELSE c6 END)::BIGINT AS experts_reached,
    (CASE st.sort_order WHEN 2 THEN c1 WHEN 3 THEN c2 WHEN 4 THEN c3 WHEN 5 THEN c4 WHEN 6 THEN c5 END)::BIGINT AS prev_stage_count,
    c1::BIGINT AS first_count
  FROM counts CROSS JOIN (VALUES (1, 'Signup'), (2, 'Profile Started'), (3, 'Profile Completed'),
    (4, 'Verification Submitted'), (5, 'Verified'), (6, 'Activated')) AS st(sort_order, stage)
),
rates AS (
  SELECT time_period, sort_order, stage, experts_reached, prev_stage_count,
  round((100.0::DOUBLE * experts_reached / NULLIF(prev_stage_count, 0))::DECIMAL(38,9), 2)::DOUBLE AS step_conversion_pct,
  round((100.0::DOUBLE * experts_reached / NULLIF(first_count, 0))::DECIMAL(38,9), 2)::DOUBLE AS overall_conversion_pct,
  (prev_stage_count - experts_reached)::BIGINT AS drop_off,
  experts_reached::DOUBLE / NULLIF(prev_stage_count, 0) AS step_ratio
  FROM stages
)
SELECT r.time_period, r.sort_order AS to_sort_order, p.stage AS from_stage, r.stage AS to_stage,
  r.drop_off AS experts_lost, r.step_conversion_pct,
  (ROW_NUMBER() OVER (PARTITION BY r.time_period ORDER BY r.drop_off DESC NULLS LAST, r.sort_order ASC))::INTEGER AS bottleneck_rank
FROM rates r JOIN rates p ON p.time_period = r.time_period AND p.sort_order = r.sort_order - 1
WHERE r.sort_order > 1
