-- Mix and rate effects of each source, country and industry on the change in activation rate between signup quarters.
WITH ex AS (
  SELECT expert_id, ANY_VALUE(signup_date) AS signup_date, ANY_VALUE(signup_source) AS signup_source,
    ANY_VALUE(country) AS country, ANY_VALUE(industry) AS industry
  FROM experts WHERE expert_id IS NOT NULL GROUP BY expert_id
),
base AS (
  SELECT ex.*, quarter(signup_date) AS q,
    (expert_id IN (SELECT expert_id FROM funnel_events WHERE event_name = 'first_engagement_completed' AND expert_id IS NOT NULL)
     AND expert_id NOT IN (SELECT expert_id FROM funnel_events WHERE event_name = 'verification_rejected' AND expert_id IS NOT NULL)
    )::INTEGER AS active
  FROM ex WHERE year(signup_date) = 2024
),
overall AS (
  SELECT q, COUNT(*)::DOUBLE AS n, SUM(active)::DOUBLE AS a, LAG(q) OVER (ORDER BY q) AS before FROM base GROUP BY q
),
parts AS (
  SELECT 'signup_source' AS dimension, signup_source AS value, q, COUNT(*) AS n, SUM(active) AS a FROM base GROUP BY ALL
  UNION ALL SELECT 'country', country, q, COUNT(*), SUM(active) FROM base GROUP BY ALL
  UNION ALL SELECT 'industry', industry, q, COUNT(*), SUM(active) FROM base GROUP BY ALL
),
pairs AS (
  SELECT k.dimension, k.value, o.q, o.n AS all_n, b.n AS all_n0, b.a / b.n AS all_r0,
    COALESCE(c.n, 0) AS n, COALESCE(c.a, 0) AS a, COALESCE(p.n, 0) AS n0, COALESCE(p.a, 0) AS a0
  FROM (SELECT DISTINCT dimension, value FROM parts) k
  CROSS JOIN overall o JOIN overall b ON b.q = o.before
  LEFT JOIN parts c ON c.dimension = k.dimension AND c.value IS NOT DISTINCT FROM k.value AND c.q = o.q
  LEFT JOIN parts p ON p.dimension = k.dimension AND p.value IS NOT DISTINCT FROM k.value AND p.q = o.before
  WHERE c.n IS NOT NULL OR p.n IS NOT NULL
),
rates AS (
  SELECT *, CASE WHEN n > 0 THEN a::DOUBLE / n ELSE a0::DOUBLE / n0 END AS r,
    CASE WHEN n0 > 0 THEN a0::DOUBLE / n0 ELSE a::DOUBLE / n END AS r0
  FROM pairs
)
SELECT dimension, value, 'Q' || q || ' 2024' AS quarter_label, n::BIGINT AS signups, a::BIGINT AS activated,
  n0::BIGINT AS previous_signups, a0::BIGINT AS previous_activated,
  ROUND((n / all_n * (r - r0) * 100)::DECIMAL(38,18), 6)::DOUBLE AS rate_effect_ppt,
  ROUND(((n / all_n - n0 / all_n0) * (r0 - all_r0) * 100)::DECIMAL(38,18), 6)::DOUBLE AS mix_effect_ppt
FROM rates
