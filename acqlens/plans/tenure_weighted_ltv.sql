-- Payouts per expert-year of tenure by signup source, for signups before 2025-01-01.
WITH ex AS (SELECT DISTINCT expert_id, signup_date, signup_source FROM experts
            WHERE expert_id IS NOT NULL AND signup_date < TIMESTAMP '2025-01-01 00:00:00'),
pay AS (SELECT expert_id, SUM(payout_amount) AS p FROM engagements GROUP BY expert_id),
j AS (
  SELECT ex.signup_source, COALESCE(pay.p, 0) AS p,
    date_diff('microsecond', ex.signup_date, TIMESTAMP '2025-01-01 00:00:00')::DOUBLE / 1000000.0::DOUBLE / 86400.0::DOUBLE / 365.0::DOUBLE AS yrs
  FROM ex LEFT JOIN pay USING (expert_id)
)
SELECT signup_source, COUNT(*)::BIGINT AS experts, SUM(p)::DECIMAL(28,2) AS total_payout, SUM(yrs) AS expert_years,
  round((SUM(p)::DOUBLE / NULLIF(SUM(yrs), 0))::DECIMAL(38,9), 2)::DOUBLE AS payout_per_expert_year
FROM j GROUP BY signup_source
