-- The per-expert fact table: dimensions, stage flags, rejection, activation time and lifetime payouts.
WITH ex AS (
  SELECT DISTINCT expert_id, signup_date, signup_source, utm_campaign, country, industry
  FROM experts WHERE expert_id IS NOT NULL
),
ev AS (
  SELECT expert_id,
    MAX(CASE WHEN event_name = 'signup' THEN 1 ELSE 0 END) AS s1,
    MAX(CASE WHEN event_name = 'profile_started' THEN 1 ELSE 0 END) AS s2,
    MAX(CASE WHEN event_name = 'profile_completed' THEN 1 ELSE 0 END) AS s3,
    MAX(CASE WHEN event_name = 'verification_submitted' THEN 1 ELSE 0 END) AS s4,
    MAX(CASE WHEN event_name = 'verification_approved' THEN 1 ELSE 0 END) AS s5,
    MAX(CASE WHEN event_name = 'first_engagement_completed' THEN 1 ELSE 0 END) AS s6,
    MAX(CASE WHEN event_name = 'verification_rejected' THEN 1 ELSE 0 END) AS rej,
    MIN(CASE WHEN event_name = 'first_engagement_completed' THEN event_timestamp END) AS activated_at
  FROM funnel_events WHERE expert_id IS NOT NULL GROUP BY expert_id
),
pay AS (
  SELECT expert_id, SUM(payout_amount) AS total_payout FROM engagements
  WHERE expert_id IS NOT NULL GROUP BY expert_id
),
f AS (
  SELECT ex.*, COALESCE(s1, 0) s1, COALESCE(s2, 0) s2, COALESCE(s3, 0) s3, COALESCE(s4, 0) s4,
    COALESCE(s5, 0) s5, COALESCE(s6, 0) s6, COALESCE(rej, 0) rej, ev.activated_at,
    COALESCE(pay.total_payout, 0) AS total_payout
  FROM ex LEFT JOIN ev USING (expert_id) LEFT JOIN pay USING (expert_id)
)
SELECT expert_id, signup_date, signup_source, utm_campaign, country, industry,
  s1::INTEGER AS has_signup, s2::INTEGER AS has_profile_started, s3::INTEGER AS has_profile_completed,
  s4::INTEGER AS has_verification_submitted, s5::INTEGER AS has_verification_approved,
  s6::INTEGER AS has_first_engagement, rej::INTEGER AS was_rejected,
  (CASE WHEN s6 = 1 AND rej = 0 THEN 1 ELSE 0 END)::INTEGER AS is_activated,
  activated_at,
  CASE WHEN s6 = 1 AND rej = 0
    THEN date_diff('microsecond', signup_date, activated_at)::DOUBLE / 1000000.0::DOUBLE / 86400.0::DOUBLE END AS days_to_activate,
  total_payout::DECIMAL(28,2) AS total_payout
FROM f
