-- Row and column counts of the published staged tables.
SELECT 'stage_claims' AS object_name, count(*) AS row_count, 25 AS column_count FROM stage_claims
UNION ALL SELECT 'stage_denials', count(*), 18 FROM stage_denials
UNION ALL SELECT 'stage_patients', count(*), 5 FROM stage_patients
