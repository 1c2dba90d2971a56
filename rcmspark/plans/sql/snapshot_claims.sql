-- One row per claim and update time, valid until the claim's next one.
WITH typed AS (
  SELECT CAST(claim_id AS VARCHAR) AS claim_id, CAST(updated_at AS TIMESTAMP) AS valid_from,
    CAST(patient_id AS VARCHAR) AS patient_id, CAST(payer_id AS VARCHAR) AS payer_id, CAST(order_id AS VARCHAR) AS order_id,
    service_date, billed_date, paid_date, posted_date, billed_amount, allowed_amount, paid_amount, adjustment_amount, patient_responsibility,
    CAST(COALESCE(billed_amount, 0) - COALESCE(paid_amount, 0) - COALESCE(adjustment_amount, 0) AS DECIMAL(14,2)) AS outstanding_balance,
    upper(trim(claim_status_code, ' ')) AS claim_status_code, upper(trim(primary_icd10_code, ' ')) AS primary_diagnosis_code,
    upper(trim(procedure_code, ' ')) AS procedure_code, upper(trim(revenue_code, ' ')) AS revenue_code,
    upper(trim(place_of_service_code, ' ')) AS place_of_service_code, trim(payer_name, ' ') AS payer_name,
    upper(trim(payer_type, ' ')) AS payer_type, trim(plan_name, ' ') AS plan_name, CAST(created_at AS TIMESTAMP) AS created_at
  FROM raw_claims WHERE claim_id IS NOT NULL
), kept AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY claim_id, valid_from ORDER BY
    created_at DESC NULLS LAST, patient_id DESC NULLS LAST, payer_id DESC NULLS LAST, order_id DESC NULLS LAST,
    service_date DESC NULLS LAST, billed_date DESC NULLS LAST, paid_date DESC NULLS LAST, posted_date DESC NULLS LAST,
    billed_amount DESC NULLS LAST, allowed_amount DESC NULLS LAST, paid_amount DESC NULLS LAST, adjustment_amount DESC NULLS LAST,
    patient_responsibility DESC NULLS LAST, outstanding_balance DESC NULLS LAST, claim_status_code DESC NULLS LAST,
    primary_diagnosis_code DESC NULLS LAST, procedure_code DESC NULLS LAST, revenue_code DESC NULLS LAST,
    place_of_service_code DESC NULLS LAST, payer_name DESC NULLS LAST, payer_type DESC NULLS LAST, plan_name DESC NULLS LAST) = 1
)
SELECT claim_id, valid_from, lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current, * EXCLUDE (claim_id, valid_from)
FROM kept WINDOW w AS (PARTITION BY claim_id ORDER BY valid_from NULLS FIRST)
