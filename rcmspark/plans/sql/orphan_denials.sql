-- Denials whose claim is not staged, with the denial's own payer.
SELECT denial_id, claim_id, payer_id, denial_date, denied_amount
FROM stage_denials
WHERE claim_id IS NULL OR claim_id NOT IN (SELECT claim_id FROM stage_claims)
