-- Earliest engagement time of each expert and its number of engagement rows.
SELECT expert_id, MIN(event_timestamp) AS activated_at, COUNT(*)::BIGINT AS engagement_events
FROM funnel_events WHERE expert_id IS NOT NULL AND event_name = 'first_engagement_completed'
GROUP BY expert_id
