-- Each stored signup source with its channel category and signup count.
SELECT signup_source,
  CASE WHEN signup_source IN ('paid_search', 'paid_social', 'linkedin_outreach') THEN 'Paid'
       WHEN signup_source IN ('organic', 'referral') THEN 'Organic/Earned'
       ELSE 'Unknown / Untracked' END AS channel_category,
  COUNT(DISTINCT expert_id)::BIGINT AS signups
FROM experts WHERE expert_id IS NOT NULL GROUP BY signup_source
