-- Therapy episodes as given, ids as text, type normalised.
SELECT CAST(therapy_id AS VARCHAR) AS therapy_id, CAST(patient_id AS VARCHAR) AS patient_id,
  CAST(referral_id AS VARCHAR) AS referral_id, upper(trim(therapy_type, ' ')) AS therapy_type,
  CAST(start_date AS DATE) AS start_date, CAST(end_date AS DATE) AS end_date,
  trim(discharge_reason, ' ') AS discharge_reason
FROM therapies
