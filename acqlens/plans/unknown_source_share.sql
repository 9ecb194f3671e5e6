-- Share of signups whose source is exactly 'unknown', per period.
WITH ex AS (SELECT DISTINCT expert_id, signup_date, signup_source FROM experts WHERE expert_id IS NOT NULL),
p AS (
  SELECT 'All' AS time_period, * FROM ex
  UNION ALL
  SELECT 'Q' || quarter(signup_date) || ' ' || year(signup_date), * FROM ex
  WHERE 'Q' || quarter(signup_date) || ' ' || year(signup_date) IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
)
SELECT time_period, COUNT(*)::BIGINT AS total_signups,
  COUNT(*) FILTER (WHERE signup_source = 'unknown')::BIGINT AS unknown_signups,
  COUNT(*) FILTER (WHERE signup_source IS NULL)::BIGINT AS null_source_signups,
  round((100.0::DOUBLE * COUNT(*) FILTER (WHERE signup_source = 'unknown') / COUNT(*))::DECIMAL(38,9), 2)::DOUBLE AS unknown_pct
FROM p GROUP BY time_period
