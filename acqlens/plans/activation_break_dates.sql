-- The signup day of 2024 that splits each group's experts into the two parts whose 60-day activation differs most.
WITH ex AS (
  SELECT expert_id, ANY_VALUE(signup_date) AS signup_date, ANY_VALUE(signup_source) AS signup_source,
    ANY_VALUE(country) AS country, ANY_VALUE(industry) AS industry
  FROM experts WHERE expert_id IS NOT NULL GROUP BY expert_id
),
ev AS (
  SELECT expert_id, MIN(event_timestamp) FILTER (WHERE event_name = 'first_engagement_completed') AS activated_at,
    BOOL_OR(event_name = 'verification_rejected') AS rejected
  FROM funnel_events GROUP BY expert_id
),
base AS (
  SELECT ex.*, signup_date::DATE AS day,
    (COALESCE(activated_at BETWEEN signup_date AND signup_date + INTERVAL 60 DAY, FALSE) AND NOT COALESCE(rejected, FALSE))::INTEGER AS active
  FROM ex LEFT JOIN ev USING (expert_id) WHERE year(signup_date) = 2024
),
parts AS (
  SELECT 'all' AS dimension, 'All' AS value, day, active FROM base
  UNION ALL SELECT 'signup_source', signup_source, day, active FROM base
  UNION ALL SELECT 'country', country, day, active FROM base
  UNION ALL SELECT 'industry', industry, day, active FROM base
),
daily AS (SELECT dimension, value, day, COUNT(*) AS n, SUM(active) AS a FROM parts GROUP BY ALL),
sums AS (
  SELECT dimension, value, day, SUM(n) OVER w - n AS n0, SUM(a) OVER w - a AS a0,
    SUM(n) OVER (PARTITION BY dimension, value) AS n, SUM(a) OVER (PARTITION BY dimension, value) AS a
  FROM daily WINDOW w AS (PARTITION BY dimension, value ORDER BY day)
),
scored AS (
  SELECT *, n - n0 AS n1, a - a0 AS a1, CASE WHEN a = 0 OR a = n THEN 0
    ELSE ((a - a0)::DOUBLE / (n - n0) - a0::DOUBLE / n0)
      / sqrt(a::DOUBLE / n * (1.0::DOUBLE - a::DOUBLE / n) * (1.0::DOUBLE / (n - n0) + 1.0::DOUBLE / n0)) END AS z
  FROM sums WHERE n0 >= 100 AND n - n0 >= 100
)
SELECT dimension, value, day AS break_date, n0::BIGINT AS signups_before, a0::BIGINT AS activated_before,
  n1::BIGINT AS signups_after, a1::BIGINT AS activated_after, z::DOUBLE AS z_score
FROM scored
QUALIFY ROW_NUMBER() OVER (PARTITION BY dimension, value ORDER BY abs(z) DESC, day) = 1
