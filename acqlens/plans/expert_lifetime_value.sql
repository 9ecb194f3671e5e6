-- Total and count of non-null payouts per expert id of the payout table.
SELECT expert_id, SUM(payout_amount)::DECIMAL(28,2) AS total_payout, COUNT(payout_amount)::BIGINT AS payout_count
FROM engagements WHERE expert_id IS NOT NULL GROUP BY expert_id
