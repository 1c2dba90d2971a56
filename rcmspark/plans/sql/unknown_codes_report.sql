-- Codes in use that are missing from the reference lists.
SELECT 'denial_reason' AS code_kind, denial_reason_code AS code, count(*) AS occurrences
FROM stage_denials
WHERE denial_reason_code IS NOT NULL AND denial_reason_code NOT IN (SELECT reason_code FROM denial_reasons)
GROUP BY denial_reason_code
UNION ALL
SELECT 'diagnosis', clean_code, count(*) FROM clean_diagnosis_codes
WHERE clean_code IS NOT NULL AND clean_code NOT IN (SELECT icd10_code FROM diagnosis_codes)
GROUP BY clean_code
