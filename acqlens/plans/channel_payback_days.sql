-- The smallest payout age at which a channel's payouts reach its spend, per period.
WITH ex AS (
  SELECT expert_id, ANY_VALUE(signup_date) AS signup_date, ANY_VALUE(signup_source) AS signup_source
  FROM experts WHERE expert_id IS NOT NULL GROUP BY expert_id
),
member AS (
  SELECT *, 'All' AS time_period FROM ex
  UNION ALL SELECT *, 'Q' || quarter(signup_date) || ' 2024' FROM ex WHERE year(signup_date) = 2024
),
spent AS (
  SELECT 'All' AS time_period, channel, SUM(spend_usd) AS spend FROM daily_channel_spend GROUP BY channel
  UNION ALL
  SELECT 'Q' || quarter(date) || ' 2024', channel, SUM(spend_usd) FROM daily_channel_spend
  WHERE year(date) = 2024 GROUP BY ALL
),
paid AS (
  SELECT m.time_period, m.signup_source,
    GREATEST(date_diff('day', m.signup_date::DATE, p.payout_date), 0) AS age, SUM(p.payout_amount) AS amount
  FROM member m JOIN dated_payouts p USING (expert_id)
  WHERE p.payout_amount IS NOT NULL AND p.payout_date IS NOT NULL AND m.signup_date IS NOT NULL
  GROUP BY ALL
),
reached AS (
  SELECT a.time_period, a.signup_source, a.age, SUM(b.amount) AS until_age
  FROM paid a JOIN paid b ON a.time_period = b.time_period AND a.signup_source = b.signup_source AND b.age <= a.age
  GROUP BY ALL
)
SELECT s.time_period, s.channel AS signup_source, s.spend::DECIMAL(28,2) AS total_spend_usd,
  COALESCE((SELECT SUM(amount) FROM paid p WHERE p.time_period = s.time_period AND p.signup_source = s.channel), 0)::DECIMAL(28,2)
    AS total_payouts,
  (SELECT MIN(age) FROM reached r WHERE r.time_period = s.time_period AND r.signup_source = s.channel AND r.until_age >= s.spend)::INTEGER
    AS payback_days
FROM spent s
WHERE s.spend > 0 AND EXISTS (SELECT 1 FROM member m WHERE m.time_period = s.time_period AND m.signup_source = s.channel)
