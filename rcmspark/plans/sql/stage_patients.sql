-- The five patient columns the aging reads.
SELECT
  CAST(patient_id AS VARCHAR) AS patient_id,
  trim(patient_name, ' ') AS patient_name,
  CAST(date_of_birth AS DATE) AS date_of_birth,
  CAST(primary_insurance_id AS VARCHAR) AS primary_insurance_id,
  CAST(secondary_insurance_id AS VARCHAR) AS secondary_insurance_id
FROM patients
WHERE patient_id IS NOT NULL
