-- Staged denials with the reference description and category of their reason code.
SELECT d.denial_id, d.denial_reason_code, r.description AS reference_description,
  r.denial_category AS reference_category, r.reason_code IS NOT NULL AS is_known_code
FROM stage_denials d LEFT JOIN denial_reasons r ON d.denial_reason_code = r.reason_code
