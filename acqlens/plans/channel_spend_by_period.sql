-- Spend per channel, over every date and per calendar-year quarter.
WITH spend_rows AS (
  SELECT channel, 'All' AS time_period, spend_usd FROM daily_channel_spend
  UNION ALL
  SELECT channel, 'Q' || quarter(date) || ' ' || year(date), spend_usd FROM daily_channel_spend
  WHERE 'Q' || quarter(date) || ' ' || year(date) IN ('Q1 2024', 'Q2 2024', 'Q3 2024', 'Q4 2024')
)
SELECT channel, time_period, COALESCE(SUM(spend_usd), 0)::DECIMAL(28,2) AS total_spend_usd
FROM spend_rows GROUP BY channel, time_period
