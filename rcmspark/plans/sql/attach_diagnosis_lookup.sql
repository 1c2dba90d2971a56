-- Cleaned diagnosis codes with their reference description and chapter.
SELECT c.claim_id, c.clean_code, d.description, d.chapter, d.icd10_code IS NOT NULL AS is_known_code
FROM clean_diagnosis_codes c LEFT JOIN diagnosis_codes d ON c.clean_code = d.icd10_code
