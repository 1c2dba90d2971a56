-- Claims above the balance floor with age, bucket, denial history, patient and flags.
SELECT
  c.claim_id, c.patient_id, c.payer_id, c.order_id, p.patient_name, p.date_of_birth,
  c.service_date, c.billed_date, c.paid_date,
  c.billed_amount, c.allowed_amount, c.paid_amount, c.adjustment_amount, c.outstanding_balance,
  c.payer_name, c.payer_type, c.plan_name, c.claim_status_code, c.primary_diagnosis_code,
  c.procedure_code,
  c.days_outstanding,
  COALESCE(b.label, '90+') AS ar_aging_bucket,
  COALESCE(b.place, 4) AS ar_aging_bucket_order,
  CAST(COALESCE(h.total_denials, 0) AS BIGINT) AS total_denials,
  COALESCE(h.has_open_denial, false) AS has_open_denial,
  h.most_recent_denial_date,
  COALESCE(h.total_denials, 0) > 0 AS has_been_denied,
  COALESCE(c.claim_status_code = 'PAID', false) AS is_paid,
  COALESCE(c.outstanding_balance > 0 AND c.claim_status_code NOT IN ('PAID', 'WRITTEN_OFF', 'VOID'), false) AS is_open_ar,
  TIMESTAMP '2025-01-01 00:00:00' AS _loaded_at
FROM (
  SELECT *, CAST(datediff('day', billed_date, COALESCE(paid_date, DATE '2025-01-01')) AS INTEGER) AS days_outstanding
  FROM stage_claims
) c
LEFT JOIN (VALUES (0, 30, '0-30', 1), (31, 60, '31-60', 2), (61, 90, '61-90', 3)) b(low, high, label, place)
  ON c.days_outstanding BETWEEN b.low AND b.high
LEFT JOIN (
  SELECT claim_id, count(*) AS total_denials, max(denial_date) AS most_recent_denial_date,
         bool_or(is_open) AS has_open_denial
  FROM stage_denials WHERE claim_id IS NOT NULL GROUP BY claim_id
) h ON c.claim_id = h.claim_id
LEFT JOIN stage_patients p ON c.patient_id = p.patient_id
WHERE c.outstanding_balance > 0.01
