-- Staged claims whose patient is missing from the patient master.
SELECT claim_id, patient_id, payer_id, outstanding_balance FROM stage_claims
WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM stage_patients)
