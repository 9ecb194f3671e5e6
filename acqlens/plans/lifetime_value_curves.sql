-- Payouts per expert until each month of 30 days since signup, over experts observed that long by 2025-07-01.
WITH ex AS (
  SELECT expert_id, ANY_VALUE(signup_date)::DATE AS signup_day, ANY_VALUE(signup_source) AS signup_source
  FROM experts WHERE expert_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY expert_id
),
observed AS (
  SELECT ex.*, m.month::INTEGER AS month FROM ex, (SELECT UNNEST(range(1, 13)) AS month) m
  WHERE date_diff('day', signup_day, DATE '2025-07-01') >= 30 * m.month
),
sizes AS (SELECT signup_source, month, COUNT(*) AS experts FROM observed GROUP BY ALL),
paid AS (
  SELECT o.signup_source, o.month, SUM(p.payout_amount) AS amount
  FROM observed o JOIN dated_payouts p USING (expert_id)
  WHERE date_diff('day', o.signup_day, p.payout_date) < 30 * o.month
  GROUP BY ALL
)
SELECT s.signup_source, s.month, s.experts::BIGINT AS experts, COALESCE(p.amount, 0)::DECIMAL(28,2) AS total_payout,
  ROUND((COALESCE(p.amount, 0)::DOUBLE / s.experts)::DECIMAL(38,9), 2)::DOUBLE AS payout_per_expert
FROM sizes s LEFT JOIN paid p ON p.signup_source IS NOT DISTINCT FROM s.signup_source AND p.month = s.month
