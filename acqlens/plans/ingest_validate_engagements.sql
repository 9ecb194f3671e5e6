-- Payout rows of experts that have a signup row and a non-null amount, repeats kept.
SELECT expert_id, payout_amount FROM engagements
WHERE payout_amount IS NOT NULL
  AND expert_id IN (SELECT expert_id FROM experts WHERE expert_id IS NOT NULL)
