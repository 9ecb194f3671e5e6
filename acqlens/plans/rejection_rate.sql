-- Share of verification submitters who were rejected at any time, per period.
WITH ex AS (SELECT DISTINCT expert_id, signup_date FROM experts WHERE expert_id IS NOT NULL),
f AS (
  SELECT expert_id,
    MAX(CASE WHEN event_name = 'verification_submitted' THEN 1 ELSE 0 END) AS sub,
    MAX(CASE WHEN event_name = 'verification_rejected' THEN 1 ELSE 0 END) AS rej
  FROM funnel_events WHERE expert_id IS NOT NULL GROUP BY expert_id
),
b AS (
  SELECT ex.*, 'Q' || quarter(signup_date) || ' ' || year(signup_date) AS ql, COALESCE(sub, 0) sub, COALESCE(rej, 0) rej
  FROM ex LEFT JOIN f USING (expert_id)
),
p AS (
  SELECT 'All' AS time_period, * FROM b
  UNION ALL SELECT ql, * FROM b WHERE ql IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
)
SELECT time_period, SUM(sub)::BIGINT AS submitted_count, SUM(sub * rej)::BIGINT AS rejected_count,
  round((100.0::DOUBLE * SUM(sub * rej) / NULLIF(SUM(sub), 0))::DECIMAL(38,9), 2)::DOUBLE AS rejection_rate_pct
FROM p GROUP BY time_period
