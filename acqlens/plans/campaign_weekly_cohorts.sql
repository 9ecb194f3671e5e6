-- Weekly 60-day activation cohorts per paid channel and campaign tag.
WITH ex AS (
  SELECT DISTINCT expert_id, signup_date, signup_source, utm_campaign FROM experts
  WHERE expert_id IS NOT NULL AND signup_source IN ('paid_search', 'paid_social', 'linkedin_outreach')
),
rej AS (
  SELECT expert_id, 1 AS rej FROM funnel_events
  WHERE expert_id IS NOT NULL AND event_name = 'verification_rejected' GROUP BY expert_id
),
fa AS (
  SELECT expert_id, MIN(event_timestamp) AS activated_at FROM funnel_events
  WHERE expert_id IS NOT NULL AND event_name = 'first_engagement_completed' GROUP BY expert_id
),
base AS (
  SELECT e.expert_id, e.signup_source, e.utm_campaign, date_trunc('week', e.signup_date) AS signup_week,
    date_diff('microsecond', e.signup_date, fa.activated_at)::DOUBLE / 1000000.0::DOUBLE / 86400.0::DOUBLE AS days_raw,
    CASE WHEN fa.activated_at IS NOT NULL
      AND date_diff('microsecond', e.signup_date, fa.activated_at)::DOUBLE / 1000000.0::DOUBLE / 86400.0::DOUBLE BETWEEN 0 AND 60
      AND COALESCE(r.rej, 0) = 0
    THEN 1 ELSE 0 END AS in_window
  FROM ex e LEFT JOIN fa USING (expert_id) LEFT JOIN rej r USING (expert_id)
),
weekly AS (
  SELECT signup_source, utm_campaign, signup_week,
    COUNT(expert_id) AS cohort_size,
    SUM(in_window) AS activated_count,
    round(AVG(days_raw) FILTER (WHERE in_window = 1)::DECIMAL(38,9), 1)::DOUBLE AS avg_days_to_activate,
    round((100.0::DOUBLE * SUM(in_window) / COUNT(expert_id))::DECIMAL(38,9), 2) AS rate,
    round(quantile_cont(days_raw, 0.5) FILTER (WHERE in_window = 1)::DECIMAL(38,9), 1)::DOUBLE AS median_days_to_activate,
    round(quantile_cont(days_raw, 0.75) FILTER (WHERE in_window = 1)::DECIMAL(38,9), 1)::DOUBLE AS p75_days_to_activate,
    round(quantile_cont(days_raw, 0.9) FILTER (WHERE in_window = 1)::DECIMAL(38,9), 1)::DOUBLE AS p90_days_to_activate
  FROM base GROUP BY signup_source, utm_campaign, signup_week
)
SELECT signup_source, utm_campaign, signup_week, cohort_size::BIGINT AS cohort_size, activated_count::BIGINT AS activated_count,
  avg_days_to_activate, rate::DOUBLE AS activation_rate_pct,
  median_days_to_activate, p75_days_to_activate, p90_days_to_activate,
  (rate - LAG(rate) OVER (PARTITION BY signup_source, utm_campaign ORDER BY signup_week ASC NULLS LAST))::DOUBLE AS wow_activation_rate_change_ppt
FROM weekly
