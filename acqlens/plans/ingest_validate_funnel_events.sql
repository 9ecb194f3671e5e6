-- Distinct exact funnel events of experts that have a signup row.
SELECT DISTINCT expert_id, event_name, event_timestamp FROM funnel_events
WHERE expert_id IS NOT NULL
  AND expert_id IN (SELECT expert_id FROM experts WHERE expert_id IS NOT NULL)
  AND event_name IN ('signup', 'profile_started', 'profile_completed', 'verification_submitted',
                     'verification_approved', 'first_engagement_completed', 'verification_rejected')
