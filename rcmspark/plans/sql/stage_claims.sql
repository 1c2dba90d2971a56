-- Current version per claim: typed, normalised, with the outstanding balance.
SELECT * EXCLUDE (_rn) FROM (
  SELECT t.*, row_number() OVER (
    PARTITION BY claim_id
    ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
      patient_id DESC NULLS LAST, payer_id DESC NULLS LAST, order_id DESC NULLS LAST,
      service_date DESC NULLS LAST, billed_date DESC NULLS LAST, paid_date DESC NULLS LAST,
      posted_date DESC NULLS LAST, billed_amount DESC NULLS LAST, allowed_amount DESC NULLS LAST,
      paid_amount DESC NULLS LAST, adjustment_amount DESC NULLS LAST,
      patient_responsibility DESC NULLS LAST, outstanding_balance DESC NULLS LAST,
      claim_status_code DESC NULLS LAST, primary_diagnosis_code DESC NULLS LAST,
      procedure_code DESC NULLS LAST, revenue_code DESC NULLS LAST,
      place_of_service_code DESC NULLS LAST, payer_name DESC NULLS LAST,
      payer_type DESC NULLS LAST, plan_name DESC NULLS LAST) AS _rn
  FROM (
    SELECT
      CAST(claim_id AS VARCHAR) AS claim_id,
      CAST(patient_id AS VARCHAR) AS patient_id,
      CAST(payer_id AS VARCHAR) AS payer_id,
      CAST(order_id AS VARCHAR) AS order_id,
      CAST(service_date AS DATE) AS service_date,
      CAST(billed_date AS DATE) AS billed_date,
      CAST(paid_date AS DATE) AS paid_date,
      CAST(posted_date AS DATE) AS posted_date,
      CAST(billed_amount AS DECIMAL(12,2)) AS billed_amount,
      CAST(allowed_amount AS DECIMAL(12,2)) AS allowed_amount,
      CAST(paid_amount AS DECIMAL(12,2)) AS paid_amount,
      CAST(adjustment_amount AS DECIMAL(12,2)) AS adjustment_amount,
      CAST(patient_responsibility AS DECIMAL(12,2)) AS patient_responsibility,
      CAST(COALESCE(billed_amount, 0) - COALESCE(paid_amount, 0) - COALESCE(adjustment_amount, 0)
           AS DECIMAL(14,2)) AS outstanding_balance,
      upper(trim(claim_status_code, ' ')) AS claim_status_code,
      upper(trim(primary_icd10_code, ' ')) AS primary_diagnosis_code,
      upper(trim(procedure_code, ' ')) AS procedure_code,
      upper(trim(revenue_code, ' ')) AS revenue_code,
      upper(trim(place_of_service_code, ' ')) AS place_of_service_code,
      trim(payer_name, ' ') AS payer_name,
      upper(trim(payer_type, ' ')) AS payer_type,
      trim(plan_name, ' ') AS plan_name,
      CAST(created_at AS TIMESTAMP) AS created_at,
      CAST(updated_at AS TIMESTAMP) AS updated_at,
      TIMESTAMP '2025-01-01 00:00:00' AS _loaded_at
    FROM raw_claims
    WHERE claim_id IS NOT NULL
  ) t
) WHERE _rn = 1
