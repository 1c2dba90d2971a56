-- Staged diagnosis codes and their clean form.
SELECT claim_id, primary_diagnosis_code AS raw_code,
  CASE WHEN length(regexp_replace(upper(trim(primary_diagnosis_code, ' ')), '[^A-Z0-9]', '', 'g')) >= 3
       THEN upper(trim(primary_diagnosis_code, ' ')) END AS clean_code
FROM stage_claims
