-- Charges, payments and adjustments of each claim with a running balance.
WITH a AS (
  SELECT COALESCE(c.claim_id, p.claim_id) AS claim_id, a.remittance_line_id, a.position, p.posted_date, a.amount
  FROM stage_adjustments a LEFT JOIN stage_charges c ON c.charge_id = a.charge_id LEFT JOIN stage_payments p ON p.payment_id = a.payment_id
  WHERE a.reason_code IS NULL OR a.reason_code NOT LIKE 'PR-%'
), e AS (
  SELECT 1 AS kind, claim_id, 'CHARGE' AS entry_type, charge_id AS source_id, 0 AS position, service_date AS entry_date, charge_amount AS amount FROM stage_charges
  UNION ALL SELECT 2, claim_id, 'PAYMENT', payment_id, 0, posted_date, -payment_amount FROM stage_payments
  UNION ALL SELECT 3, claim_id, 'ADJUSTMENT', remittance_line_id, position, posted_date, -amount FROM a
)
SELECT claim_id, entry_type, source_id, position, entry_date, CAST(COALESCE(amount, 0) AS DECIMAL(12,2)) AS amount,
  CAST(sum(COALESCE(amount, 0)) OVER (PARTITION BY claim_id ORDER BY entry_date NULLS LAST, kind, source_id, position ROWS UNBOUNDED PRECEDING) AS DECIMAL(24,2)) AS balance
FROM e WHERE claim_id IS NOT NULL
