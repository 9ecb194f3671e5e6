-- Event and payout rows whose expert id is NULL or matches no signup, per table and id.
WITH ids AS (SELECT DISTINCT expert_id FROM experts WHERE expert_id IS NOT NULL)
SELECT 'funnel_events' AS table_name, expert_id, COUNT(*)::BIGINT AS row_count,
  COUNT(*) FILTER (WHERE event_name IN ('signup', 'profile_started', 'profile_completed', 'verification_submitted',
    'verification_approved', 'first_engagement_completed', 'verification_rejected'))::BIGINT AS event_rows_named_funnel,
  NULL::DECIMAL(28,2) AS payout_total
FROM funnel_events e WHERE expert_id IS NULL OR expert_id NOT IN (SELECT expert_id FROM ids)
GROUP BY expert_id
UNION ALL
SELECT 'engagements', expert_id, COUNT(*)::BIGINT, NULL::BIGINT, COALESCE(SUM(payout_amount), 0)::DECIMAL(28,2)
FROM engagements WHERE expert_id IS NULL OR expert_id NOT IN (SELECT expert_id FROM ids)
GROUP BY expert_id
