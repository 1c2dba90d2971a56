-- Typed denial events with recovered and open flags; repeats stay.
SELECT
  denial_id, claim_id, patient_id, payer_id, denial_date, appeal_date, resolved_date,
  denial_reason_code, denial_reason_description, denial_category, appeal_status,
  appeal_amount, recovered_amount, denied_amount,
  COALESCE(appeal_status = 'OVERTURNED', false) AS is_recovered,
  COALESCE(resolved_date IS NULL AND appeal_status NOT IN ('UPHELD', 'OVERTURNED'), false) AS is_open,
  created_at,
  TIMESTAMP '2025-01-01 00:00:00' AS _loaded_at
FROM (
  SELECT
    CAST(denial_id AS VARCHAR) AS denial_id,
    CAST(claim_id AS VARCHAR) AS claim_id,
    CAST(patient_id AS VARCHAR) AS patient_id,
    CAST(payer_id AS VARCHAR) AS payer_id,
    CAST(denial_date AS DATE) AS denial_date,
    CAST(appeal_date AS DATE) AS appeal_date,
    CAST(resolved_date AS DATE) AS resolved_date,
    upper(trim(denial_reason_code, ' ')) AS denial_reason_code,
    trim(denial_reason_description, ' ') AS denial_reason_description,
    upper(trim(denial_category, ' ')) AS denial_category,
    upper(trim(appeal_status, ' ')) AS appeal_status,
    CAST(appeal_amount AS DECIMAL(12,2)) AS appeal_amount,
    CAST(recovered_amount AS DECIMAL(12,2)) AS recovered_amount,
    CAST(denied_amount AS DECIMAL(12,2)) AS denied_amount,
    CAST(created_at AS TIMESTAMP) AS created_at
  FROM raw_denials
  WHERE denial_id IS NOT NULL
)
