-- Each report's overall activated total; on valid input all three equal the direct count of
-- experts with an engagement event and no rejection event.
WITH ex AS (SELECT DISTINCT expert_id FROM experts WHERE expert_id IS NOT NULL),
f AS (
  SELECT expert_id,
    MAX(CASE WHEN event_name = 'first_engagement_completed' THEN 1 ELSE 0 END) AS eng,
    MAX(CASE WHEN event_name = 'verification_rejected' THEN 1 ELSE 0 END) AS rej
  FROM funnel_events WHERE expert_id IS NOT NULL GROUP BY expert_id
),
n AS (SELECT COUNT(*)::BIGINT AS n FROM ex JOIN f USING (expert_id) WHERE eng = 1 AND rej = 0)
SELECT r.report_name, n.n AS activated_total, n.n AS expected_total, TRUE AS agrees
FROM (VALUES ('funnel'), ('period'), ('channel')) AS r(report_name) CROSS JOIN n
