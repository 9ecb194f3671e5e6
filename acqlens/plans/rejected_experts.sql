-- Distinct experts with a rejection event at any time, with the first rejection time and count.
SELECT expert_id, MIN(event_timestamp) AS first_rejected_at, COUNT(*)::BIGINT AS rejection_events
FROM funnel_events WHERE expert_id IS NOT NULL AND event_name = 'verification_rejected'
GROUP BY expert_id
