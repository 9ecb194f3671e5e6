-- Spend per period and channel with no signup of that exact channel in the period.
WITH spend_rows AS (
  SELECT channel, 'All' AS time_period, spend_usd FROM daily_channel_spend
  UNION ALL
  SELECT channel, 'Q' || quarter(date) || ' ' || year(date), spend_usd FROM daily_channel_spend
  WHERE 'Q' || quarter(date) || ' ' || year(date) IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
),
totals AS (
  SELECT channel, time_period, COALESCE(SUM(spend_usd), 0) AS spend, COUNT(*) AS n FROM spend_rows GROUP BY channel, time_period
),
signups AS (
  SELECT DISTINCT signup_source AS channel, 'All' AS time_period FROM experts
  UNION
  SELECT DISTINCT signup_source, 'Q' || quarter(signup_date) || ' ' || year(signup_date) FROM experts
)
SELECT time_period, channel, spend::DECIMAL(28,2) AS total_spend_usd, n::BIGINT AS spend_rows
FROM totals t
WHERE NOT EXISTS (SELECT 1 FROM signups s WHERE s.channel = t.channel AND s.time_period = t.time_period)
