-- One row per expert id whose non-null rows are all identical; ids with differing rows are left out.
WITH d AS (SELECT DISTINCT * FROM experts WHERE expert_id IS NOT NULL),
ok AS (SELECT expert_id FROM d GROUP BY expert_id HAVING COUNT(*) = 1)
SELECT d.* FROM d JOIN ok USING (expert_id)
