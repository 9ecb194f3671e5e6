-- Lifetime payouts per expert once every payout row has streamed in.
SELECT expert_id, SUM(payout_amount)::DECIMAL(28,2) AS total_payout, COUNT(payout_amount)::BIGINT AS payout_count
FROM engagements WHERE expert_id IS NOT NULL GROUP BY expert_id
