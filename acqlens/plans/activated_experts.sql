-- Experts with an engagement event and no rejection event.
SELECT DISTINCT expert_id FROM funnel_events
WHERE expert_id IS NOT NULL AND event_name = 'first_engagement_completed'
  AND expert_id NOT IN (SELECT expert_id FROM funnel_events
                        WHERE event_name = 'verification_rejected' AND expert_id IS NOT NULL)
