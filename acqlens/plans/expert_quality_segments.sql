-- Per paid expert: payout count and total, earner type and payout decile.
WITH ex AS (SELECT DISTINCT expert_id, signup_source FROM experts WHERE expert_id IS NOT NULL),
pay AS (
  SELECT expert_id, COUNT(payout_amount) AS payout_count, SUM(payout_amount) AS total_payout
  FROM engagements WHERE payout_amount IS NOT NULL GROUP BY expert_id
),
j AS (SELECT ex.expert_id, ex.signup_source, pay.payout_count, pay.total_payout FROM ex JOIN pay USING (expert_id)),
r AS (SELECT *, (RANK() OVER (ORDER BY total_payout) - 1) AS smaller, COUNT(*) OVER () AS n FROM j)
SELECT expert_id, signup_source, payout_count::BIGINT AS payout_count, total_payout::DECIMAL(28,2) AS total_payout,
  CASE WHEN payout_count = 1 THEN 'one_and_done' ELSE 'repeat' END AS earner_type,
  (1 + (10 * smaller) // n)::INTEGER AS payout_decile
FROM r
