-- Open denials ranked by denied amount within the claim payer.
WITH o AS (SELECT DISTINCT * EXCLUDE (_loaded_at) FROM stage_denials WHERE is_open)
SELECT o.denial_id, o.claim_id, c.payer_id, o.denial_reason_code, o.denied_amount,
  CAST(datediff('day', o.denial_date, DATE '2025-01-01') AS INTEGER) AS age_days,
  CAST(dense_rank() OVER (PARTITION BY c.payer_id ORDER BY o.denied_amount DESC NULLS LAST, o.denial_id ASC) AS INTEGER) AS payer_rank
FROM o LEFT JOIN stage_claims c ON o.claim_id = c.claim_id
