-- Open AR per patient with the oldest bucket and whether the patient is on file.
SELECT a.patient_id, count(DISTINCT a.claim_id) AS open_claims,
  CAST(sum(a.outstanding_balance) AS DECIMAL(24,2)) AS open_balance,
  CAST(max(a.ar_aging_bucket_order) AS INTEGER) AS oldest_bucket_order,
  a.patient_id IN (SELECT patient_id FROM stage_patients) AS has_patient_record
FROM claims_with_aging a WHERE a.is_open_ar AND a.patient_id IS NOT NULL
GROUP BY a.patient_id
