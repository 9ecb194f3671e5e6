-- Per signup source, paid experts by payout decile and earner type, with the share of the source.
WITH ex AS (SELECT DISTINCT expert_id, signup_source FROM experts WHERE expert_id IS NOT NULL),
pay AS (
  SELECT expert_id, COUNT(payout_amount) AS payout_count, SUM(payout_amount) AS total_payout
  FROM engagements WHERE payout_amount IS NOT NULL GROUP BY expert_id
),
j AS (SELECT ex.expert_id, ex.signup_source, pay.payout_count, pay.total_payout FROM ex JOIN pay USING (expert_id)),
r AS (SELECT *, (RANK() OVER (ORDER BY total_payout) - 1) AS smaller, COUNT(*) OVER () AS n FROM j),
s AS (
  SELECT signup_source, CASE WHEN payout_count = 1 THEN 'one_and_done' ELSE 'repeat' END AS earner_type,
    (1 + (10 * smaller) // n)::INTEGER AS payout_decile, total_payout FROM r
),
c AS (SELECT signup_source, payout_decile, earner_type, COUNT(*) AS experts, SUM(total_payout) AS total_payout
      FROM s GROUP BY ALL)
SELECT signup_source, payout_decile, earner_type, experts::BIGINT AS experts, total_payout::DECIMAL(28,2) AS total_payout,
  round((100.0::DOUBLE * experts / SUM(experts) OVER (PARTITION BY signup_source))::DECIMAL(38,9), 2)::DOUBLE AS share_of_source_pct
FROM c
