-- Claims owing money back.
SELECT claim_id, payer_id, claim_status_code, outstanding_balance,
  CAST(-outstanding_balance AS DECIMAL(14,2)) AS credit
FROM stage_claims WHERE outstanding_balance < 0
