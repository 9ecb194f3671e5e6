-- Distinct signups per signup day and source once every signup row has streamed in.
SELECT signup_date::DATE AS signup_day, signup_source, COUNT(DISTINCT expert_id)::BIGINT AS signups
FROM experts GROUP BY signup_date::DATE, signup_source
