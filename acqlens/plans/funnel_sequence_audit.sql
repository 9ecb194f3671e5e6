-- Experts at each stage whose times or missing events contradict the order of the funnel, per period.
WITH ex AS (
  SELECT expert_id, ANY_VALUE(signup_date) AS signup_date FROM experts WHERE expert_id IS NOT NULL GROUP BY expert_id
),
member AS (
  SELECT *, 'All' AS time_period FROM ex
  UNION ALL SELECT *, 'Q' || quarter(signup_date) || ' 2024' FROM ex WHERE year(signup_date) = 2024
),
stages (sort_order, stage, event_name) AS (
  VALUES (1, 'Signup', 'signup'), (2, 'Profile Started', 'profile_started'), (3, 'Profile Completed', 'profile_completed'),
    (4, 'Verification Submitted', 'verification_submitted'), (5, 'Verified', 'verification_approved'),
    (6, 'Activated', 'first_engagement_completed')
),
reached AS (
  SELECT e.expert_id, s.sort_order, MIN(e.event_timestamp) AS at
  FROM funnel_events e JOIN stages s USING (event_name) WHERE e.expert_id IS NOT NULL GROUP BY ALL
),
rejected AS (SELECT DISTINCT expert_id FROM funnel_events WHERE event_name = 'verification_rejected' AND expert_id IS NOT NULL)
SELECT m.time_period, s.sort_order::INTEGER AS sort_order, s.stage,
  COUNT(r.expert_id)::BIGINT AS experts_with_event,
  CASE WHEN s.sort_order > 1 THEN COUNT(*) FILTER (WHERE r.expert_id IS NOT NULL AND p.expert_id IS NULL) END::BIGINT AS missing_previous,
  CASE WHEN s.sort_order > 1 THEN COUNT(*) FILTER (WHERE r.at < p.at) END::BIGINT AS before_previous,
  COUNT(*) FILTER (WHERE r.at < m.signup_date)::BIGINT AS before_signup,
  COUNT(*) FILTER (WHERE r.expert_id IS NOT NULL AND x.expert_id IS NOT NULL)::BIGINT AS was_rejected
FROM member m CROSS JOIN stages s
LEFT JOIN reached r ON r.expert_id = m.expert_id AND r.sort_order = s.sort_order
LEFT JOIN reached p ON p.expert_id = m.expert_id AND p.sort_order = s.sort_order - 1
LEFT JOIN rejected x ON x.expert_id = m.expert_id
GROUP BY m.time_period, s.sort_order, s.stage
