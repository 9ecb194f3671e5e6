-- Payouts of the 2024 signup quarters carried forward to 12 months by the growth that each source's experts showed.
WITH RECURSIVE ex AS (
  SELECT expert_id, ANY_VALUE(signup_date)::DATE AS signup_day, COALESCE(ANY_VALUE(signup_source), '<none>') AS source
  FROM experts WHERE expert_id IS NOT NULL AND signup_date IS NOT NULL GROUP BY expert_id
),
seen AS (
  SELECT *, LEAST(date_diff('day', signup_day, DATE '2025-07-01') // 30, 12) AS o FROM ex
  WHERE date_diff('day', signup_day, DATE '2025-07-01') >= 30
),
months AS (SELECT UNNEST(range(1, 13)) AS m),
paid AS (
  SELECT s.expert_id, s.source, s.signup_day, s.o, months.m,
    (SELECT COALESCE(SUM(p.payout_amount), 0) FROM dated_payouts p
     WHERE p.expert_id = s.expert_id AND date_diff('day', s.signup_day, p.payout_date) < 30 * months.m) AS amount
  FROM seen s, months WHERE months.m <= s.o
),
growth AS (
  SELECT a.source, a.m, SUM(a.amount)::DOUBLE AS now, SUM(b.amount)::DOUBLE AS before
  FROM paid a JOIN paid b ON a.expert_id = b.expert_id AND b.m = a.m - 1 GROUP BY ALL
),
carried AS (
  SELECT source, 12 AS o, 1.0::DOUBLE AS factor FROM (SELECT DISTINCT source FROM ex)
  UNION ALL
  SELECT c.source, c.o - 1,
    c.factor * COALESCE((SELECT CASE WHEN g.now > 0 AND g.before > 0 THEN g.now / g.before ELSE 1 END
                         FROM growth g WHERE g.source = c.source AND g.m = c.o), 1)
  FROM carried c WHERE c.o > 1
),
quarters AS (
  SELECT p.source, 'Q' || quarter(p.signup_day) || ' 2024' AS quarter_label, COUNT(*) AS experts, SUM(p.amount) AS observed,
    SUM(p.amount::DOUBLE * c.factor) AS projected
  FROM paid p JOIN carried c ON c.source = p.source AND c.o = p.o
  WHERE p.m = p.o AND year(p.signup_day) = 2024 GROUP BY ALL
),
spent AS (
  SELECT channel, 'Q' || quarter(date) || ' 2024' AS quarter_label, COALESCE(SUM(spend_usd), 0) AS spend
  FROM daily_channel_spend WHERE year(date) = 2024 GROUP BY ALL
)
SELECT NULLIF(q.source, '<none>') AS signup_source, q.quarter_label, q.experts::BIGINT AS experts,
  q.observed::DECIMAL(28,2) AS observed_payout, q.projected AS projected_payout,
  COALESCE(s.spend, 0)::DECIMAL(28,2) AS total_spend_usd,
  CASE WHEN s.spend > 0 THEN q.projected / s.spend::DOUBLE END AS projected_ltv_cac
FROM quarters q LEFT JOIN spent s ON s.channel = q.source AND s.quarter_label = q.quarter_label
