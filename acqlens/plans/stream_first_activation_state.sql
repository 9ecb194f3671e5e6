-- Activation state per expert with an engagement or rejection event, once every event has streamed in.
SELECT expert_id,
  MIN(CASE WHEN event_name = 'first_engagement_completed' THEN event_timestamp END) AS activated_at,
  BOOL_OR(event_name = 'verification_rejected') AS was_rejected,
  BOOL_OR(event_name = 'first_engagement_completed') AND NOT BOOL_OR(event_name = 'verification_rejected') AS is_activated
FROM funnel_events
WHERE expert_id IS NOT NULL AND event_name IN ('first_engagement_completed', 'verification_rejected')
GROUP BY expert_id
