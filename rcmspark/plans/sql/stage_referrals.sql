-- One staged referral per referral id; type and status normalised.
SELECT DISTINCT
  CAST(referral_id AS VARCHAR) AS referral_id, CAST(patient_id AS VARCHAR) AS patient_id,
  CAST(referral_date AS DATE) AS referral_date, CAST(start_date AS DATE) AS start_date,
  upper(trim(therapy_type, ' ')) AS therapy_type, trim(referral_source, ' ') AS referral_source,
  upper(trim(referral_status, ' ')) AS referral_status, CAST(created_at AS TIMESTAMP) AS created_at
FROM referrals WHERE referral_id IS NOT NULL
