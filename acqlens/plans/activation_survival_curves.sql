-- Kaplan-Meier share of each source's experts not yet activated, days 0 to 90 after signup.
WITH ex AS (SELECT DISTINCT expert_id, signup_date, signup_source FROM experts
            WHERE expert_id IS NOT NULL AND signup_date IS NOT NULL AND signup_date < TIMESTAMP '2025-01-01 00:00:00'),
f AS (
  SELECT expert_id,
    MAX(CASE WHEN event_name = 'first_engagement_completed' THEN 1 ELSE 0 END) AS engaged,
    MAX(CASE WHEN event_name = 'verification_rejected' THEN 1 ELSE 0 END) AS rej,
    MIN(CASE WHEN event_name = 'first_engagement_completed' THEN event_timestamp END) AS activated_at
  FROM funnel_events WHERE expert_id IS NOT NULL GROUP BY expert_id
),
b AS (
  SELECT ex.signup_source,
    (COALESCE(f.engaged, 0) = 1 AND COALESCE(f.rej, 0) = 0 AND f.activated_at IS NOT NULL
      AND f.activated_at <= TIMESTAMP '2025-01-01 00:00:00') AS act,
    date_diff('microsecond', ex.signup_date, f.activated_at)::DOUBLE / 1000000.0::DOUBLE / 86400.0::DOUBLE AS t_act,
    date_diff('microsecond', ex.signup_date, TIMESTAMP '2025-01-01 00:00:00')::DOUBLE / 1000000.0::DOUBLE / 86400.0::DOUBLE AS t_cens
  FROM ex LEFT JOIN f USING (expert_id)
),
d AS (
  SELECT signup_source, CASE WHEN act THEN greatest(floor(t_act), 0) ELSE floor(t_cens) END::INTEGER AS day,
    CASE WHEN act THEN 1 ELSE 0 END AS ev FROM b
),
counts AS (SELECT signup_source, day, SUM(ev) AS a, SUM(1 - ev) AS c FROM d GROUP BY signup_source, day),
totals AS (SELECT signup_source, SUM(a + c) AS total FROM counts GROUP BY signup_source),
grid AS (SELECT t.signup_source, t.total, g.day::INTEGER AS day FROM totals t CROSS JOIN range(0, 91) g(day)),
full_ AS (
  SELECT g.signup_source, g.day, g.total, COALESCE(c.a, 0) AS a, COALESCE(c.c, 0) AS c
  FROM grid g LEFT JOIN counts c ON c.signup_source IS NOT DISTINCT FROM g.signup_source AND c.day = g.day
),
risk AS (
  SELECT *, total - COALESCE(SUM(a + c) OVER (PARTITION BY signup_source ORDER BY day
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS at_risk
  FROM full_
)
SELECT signup_source, day, at_risk::BIGINT AS at_risk, a::BIGINT AS activated_on_day, c::BIGINT AS censored_on_day,
  product(CASE WHEN at_risk > 0 THEN 1.0::DOUBLE - a::DOUBLE / at_risk::DOUBLE ELSE 1.0::DOUBLE END)
    OVER (PARTITION BY signup_source ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM risk
