-- Raw claim rows without a claim id, repeats kept.
SELECT CAST(patient_id AS VARCHAR) AS patient_id, CAST(payer_id AS VARCHAR) AS payer_id,
  CAST(billed_date AS DATE) AS billed_date, CAST(billed_amount AS DECIMAL(12,2)) AS billed_amount,
  CAST(updated_at AS TIMESTAMP) AS updated_at, 'NULL_CLAIM_ID' AS reason
FROM raw_claims WHERE claim_id IS NULL
