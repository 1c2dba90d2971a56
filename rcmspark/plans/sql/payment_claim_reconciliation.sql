-- Claims whose posted payer cash differs from the current paid amount.
WITH p AS (
  SELECT claim_id, CAST(sum(payment_amount) AS DECIMAL(24,2)) AS posted FROM stage_payments
  WHERE claim_id IS NOT NULL AND payer_id IS NOT NULL GROUP BY claim_id
), c AS (SELECT claim_id, COALESCE(paid_amount, 0) AS claim_paid FROM stage_claims), j AS (
  SELECT COALESCE(p.claim_id, c.claim_id) AS claim_id, CAST(COALESCE(p.posted, 0) AS DECIMAL(24,2)) AS posted,
    CAST(c.claim_paid AS DECIMAL(12,2)) AS claim_paid, c.claim_id IS NOT NULL AS in_claims
  FROM p FULL OUTER JOIN c ON p.claim_id = c.claim_id
)
SELECT claim_id, posted, claim_paid, CAST(posted - claim_paid AS DECIMAL(24,2)) AS difference, in_claims
FROM j WHERE claim_paid IS NULL OR posted <> claim_paid
