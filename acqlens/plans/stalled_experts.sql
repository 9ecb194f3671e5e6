-- Experts who stopped before activation, and how many who waited as long at that stage moved on within 30 more days.
WITH ex AS (
  SELECT expert_id, ANY_VALUE(signup_date) AS signup_date, ANY_VALUE(signup_source) AS signup_source,
    ANY_VALUE(country) AS country, ANY_VALUE(industry) AS industry
  FROM experts WHERE expert_id IS NOT NULL GROUP BY expert_id
),
signed AS (SELECT * FROM ex WHERE signup_date IS NULL OR signup_date < TIMESTAMP '2025-01-01'),
known AS (SELECT * FROM funnel_events WHERE event_timestamp IS NULL OR event_timestamp < TIMESTAMP '2025-01-01'),
stages (sort_order, stage, event_name) AS (
  VALUES (2, 'Profile Started', 'profile_started'), (3, 'Profile Completed', 'profile_completed'),
    (4, 'Verification Submitted', 'verification_submitted'), (5, 'Verified', 'verification_approved'),
    (6, 'Activated', 'first_engagement_completed')
),
reached AS (
  SELECT expert_id, 1 AS sort_order, 'Signup' AS stage, signup_date AS since FROM signed WHERE signup_date IS NOT NULL
  UNION ALL
  SELECT k.expert_id, s.sort_order, s.stage, MIN(k.event_timestamp) AS since FROM known k JOIN stages s USING (event_name)
  JOIN signed USING (expert_id) WHERE k.event_timestamp IS NOT NULL GROUP BY ALL
),
rejected AS (SELECT expert_id, MIN(event_timestamp) AS since FROM known WHERE event_name = 'verification_rejected' GROUP BY expert_id),
moves AS (
  SELECT r.expert_id, r.sort_order, r.since, MIN(h.since) AS moved_at, ANY_VALUE(x.since) AS rejected_at
  FROM reached r LEFT JOIN reached h ON h.expert_id = r.expert_id AND h.sort_order > r.sort_order
  LEFT JOIN rejected x ON x.expert_id = r.expert_id
  GROUP BY r.expert_id, r.sort_order, r.since
),
stays AS (
  SELECT sort_order, since, LEAST(COALESCE(moved_at, TIMESTAMP '9999-01-01'), COALESCE(rejected_at, TIMESTAMP '9999-01-01')) AS until_at,
    moved_at IS NOT NULL AND (rejected_at IS NULL OR moved_at <= rejected_at) AS moved
  FROM moves
),
stalled AS (
  SELECT r.expert_id, r.sort_order, r.stage, (date_diff('microsecond', r.since, TIMESTAMP '2025-01-01') // 86400000000)::INTEGER AS w
  FROM reached r
  WHERE r.sort_order = (SELECT MAX(sort_order) FROM reached m WHERE m.expert_id = r.expert_id)
    AND r.expert_id NOT IN (
      SELECT expert_id FROM known WHERE expert_id IS NOT NULL AND event_name IN ('first_engagement_completed', 'verification_rejected'))
),
outlook AS (
  SELECT k.sort_order, k.w, COUNT(*) AS n, COUNT(*) FILTER (WHERE s.moved AND s.until_at < s.since + to_days(k.w + 30)) AS moved
  FROM (SELECT DISTINCT sort_order, w FROM stalled) k JOIN stays s
    ON s.sort_order = k.sort_order AND s.since + to_days(k.w + 30) <= TIMESTAMP '2025-01-01' AND s.until_at >= s.since + to_days(k.w)
  GROUP BY k.sort_order, k.w
)
SELECT t.expert_id, e.signup_source, e.country, e.industry, t.sort_order::INTEGER AS sort_order, t.stage, t.w AS days_waiting,
  COALESCE(o.n, 0)::BIGINT AS comparable_experts, 100.0::DOUBLE * o.moved::DOUBLE / o.n::DOUBLE AS moved_on_pct
FROM stalled t JOIN ex e USING (expert_id) LEFT JOIN outlook o ON o.sort_order = t.sort_order AND o.w = t.w
