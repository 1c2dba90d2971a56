-- Grain keys held by more than one row.
SELECT 'stage_claims' AS table_name, claim_id AS key_value, count(*) AS occurrences FROM stage_claims
WHERE claim_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'stage_denials', denial_id, count(*) FROM stage_denials WHERE denial_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'ar_aging_mart', aging_id, count(*) FROM ar_aging_mart WHERE aging_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'denial_summary_mart', denial_summary_id, count(*) FROM denial_summary_mart
WHERE denial_summary_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
