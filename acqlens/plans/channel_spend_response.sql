-- Least-squares line of log activated signups on log spend over the weeks of 2024, with average and marginal cost, per paid channel.
WITH ex AS (
  SELECT DISTINCT expert_id, signup_date, signup_source FROM experts WHERE expert_id IS NOT NULL
),
ev AS (
  SELECT expert_id, MIN(event_timestamp) FILTER (WHERE event_name = 'first_engagement_completed') AS activated_at,
    BOOL_OR(event_name = 'verification_rejected') AS rejected
  FROM funnel_events GROUP BY expert_id
),
active AS (
  SELECT signup_source AS channel, date_trunc('week', signup_date)::DATE AS week, COUNT(*) AS a
  FROM ex JOIN ev USING (expert_id)
  WHERE activated_at BETWEEN signup_date AND signup_date + INTERVAL 60 DAY AND NOT rejected
  GROUP BY ALL
),
spent AS (
  SELECT channel, date_trunc('week', date)::DATE AS week, SUM(spend_usd) AS s FROM daily_channel_spend
  WHERE channel IN ('paid_search', 'paid_social', 'linkedin_outreach') AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-29'
  GROUP BY ALL HAVING SUM(spend_usd) > 0
),
lines AS (
  SELECT channel, COUNT(*) AS n, SUM(s) AS s, SUM(a) AS a, regr_slope(ln(a::DOUBLE), ln(s::DOUBLE)) AS b,
    regr_syy(ln(a::DOUBLE), ln(s::DOUBLE)) AS yy, regr_sxx(ln(a::DOUBLE), ln(s::DOUBLE)) AS xx, regr_sxy(ln(a::DOUBLE), ln(s::DOUBLE)) AS xy
  FROM spent JOIN active USING (channel, week) GROUP BY channel HAVING COUNT(*) >= 3 AND MIN(s) < MAX(s)
)
SELECT channel, n::INTEGER AS weeks, s::DECIMAL(28,2) AS total_spend_usd, a::BIGINT AS activated_count, b AS elasticity,
  sqrt(greatest(yy - xy * xy / xx, 0) / (n - 2) / xx) AS std_error, s::DOUBLE / a AS avg_cost_per_activated,
  CASE WHEN b > 0 THEN s::DOUBLE / a / b END AS marginal_cost_per_activated
FROM lines
