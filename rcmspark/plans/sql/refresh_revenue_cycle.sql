-- Rows of each object the nightly run writes, and the failing data tests.
WITH f AS (SELECT CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS k FROM mart_data_tests)
SELECT 'stage_claims' AS object_name, (SELECT count(*) FROM stage_claims) AS row_count, k AS tests_failed FROM f
UNION ALL SELECT 'stage_denials', (SELECT count(*) FROM stage_denials), k FROM f
UNION ALL SELECT 'stage_patients', (SELECT count(*) FROM stage_patients), k FROM f
UNION ALL SELECT 'ar_aging_mart', (SELECT count(*) FROM ar_aging_mart), k FROM f
UNION ALL SELECT 'denial_summary_mart', (SELECT count(*) FROM denial_summary_mart), k FROM f
