-- Unknown-source and untagged-paid shares by country, industry and signup source.
WITH ex AS (SELECT DISTINCT * FROM experts WHERE expert_id IS NOT NULL),
d AS (
  SELECT 'country' AS dimension, country AS value, * FROM ex
  UNION ALL SELECT 'industry', industry, * FROM ex
  UNION ALL SELECT 'signup_source', signup_source, * FROM ex
),
c AS (
  SELECT dimension, value, COUNT(*) AS signups,
    COUNT(*) FILTER (WHERE signup_source = 'unknown') AS unknown_source,
    COUNT(*) FILTER (WHERE signup_source IN ('paid_search', 'paid_social', 'linkedin_outreach')) AS paid_signups,
    COUNT(*) FILTER (WHERE signup_source IN ('paid_search', 'paid_social', 'linkedin_outreach')
                     AND (utm_campaign IS NULL OR utm_campaign = '')) AS untagged_paid
  FROM d GROUP BY dimension, value
)
SELECT dimension, value, signups::BIGINT AS signups, unknown_source::BIGINT AS unknown_source,
  paid_signups::BIGINT AS paid_signups, untagged_paid::BIGINT AS untagged_paid,
  round((100.0::DOUBLE * unknown_source / signups)::DECIMAL(38,9), 2)::DOUBLE AS unknown_pct,
  round((100.0::DOUBLE * untagged_paid / NULLIF(paid_signups, 0))::DECIMAL(38,9), 2)::DOUBLE AS untagged_pct
FROM c
