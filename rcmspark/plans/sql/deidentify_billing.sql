-- Staged claims with keyed tokens for ids and dates moved back by 1 to 365 days per patient.
SELECT
  sha256('demo|claim|' || claim_id) AS claim_id,
  sha256('demo|patient|' || patient_id) AS patient_id,
  payer_id,
  sha256('demo|order|' || order_id) AS order_id,
  service_date - days AS service_date,
  billed_date - days AS billed_date,
  paid_date - days AS paid_date,
  posted_date - days AS posted_date,
  billed_amount, allowed_amount, paid_amount, adjustment_amount, patient_responsibility, outstanding_balance,
  claim_status_code, primary_diagnosis_code, procedure_code, revenue_code, place_of_service_code,
  payer_name, payer_type, plan_name
FROM (
  SELECT *, CAST(1 + CAST('0x' || substr(sha256('demo|shift|' || coalesce(patient_id, '')), 1, 8) AS BIGINT) % 365 AS INTEGER) AS days
  FROM stage_claims
)
