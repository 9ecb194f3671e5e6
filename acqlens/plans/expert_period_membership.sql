-- Each expert under 'All' and under its calendar-year signup quarter.
WITH ex AS (SELECT DISTINCT expert_id, signup_date FROM experts WHERE expert_id IS NOT NULL),
q AS (
  SELECT expert_id, date_trunc('quarter', signup_date) AS signup_quarter,
    'Q' || quarter(signup_date) || ' ' || year(signup_date) AS quarter_label FROM ex
)
SELECT expert_id, 'All' AS time_period, signup_quarter, quarter_label FROM q
UNION ALL
SELECT expert_id, quarter_label, signup_quarter, quarter_label FROM q
WHERE quarter_label IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
