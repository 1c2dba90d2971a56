-- Paid claims paid below allowed less patient responsibility, per claim payer and procedure.
WITH p AS (
  SELECT payer_id, procedure_code,
    allowed_amount - COALESCE(patient_responsibility, 0) - COALESCE(paid_amount, 0) AS shortfall
  FROM stage_claims WHERE claim_status_code = 'PAID' AND allowed_amount IS NOT NULL
)
SELECT payer_id, procedure_code, count(*) AS paid_claims,
  count(*) FILTER (WHERE shortfall > 0) AS underpaid_claims,
  CAST(COALESCE(sum(shortfall) FILTER (WHERE shortfall > 0), 0) AS DECIMAL(24,2)) AS total_shortfall,
  CAST(CAST((20000 * count(*) FILTER (WHERE shortfall > 0) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS underpaid_rate_pct
FROM p GROUP BY ALL
