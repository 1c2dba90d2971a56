-- One row per data test on the staged tables and marts, with its failures.
WITH n AS (
  SELECT 'not_null:' || table_name || '.' || column_name AS test_name, null_count AS failures FROM check_not_null
), u AS (
  SELECT t.test_name, COALESCE(x.k, 0) AS failures FROM (VALUES
    ('unique:stage_claims.claim_id', 'stage_claims'), ('unique:stage_denials.denial_id', 'stage_denials'),
    ('unique:ar_aging_mart.aging_id', 'ar_aging_mart'), ('unique:denial_summary_mart.denial_summary_id', 'denial_summary_mart')
  ) t(test_name, table_name)
  LEFT JOIN (SELECT table_name, count(*) AS k FROM check_unique GROUP BY table_name) x ON x.table_name = t.table_name
), a AS (
  SELECT t.test_name, COALESCE(x.k, 0) AS failures FROM (VALUES
    ('accepted_values:stage_denials.denial_category', 'stage_denials', 'denial_category'),
    ('accepted_values:stage_denials.appeal_status', 'stage_denials', 'appeal_status'),
    ('accepted_values:stage_claims.payer_type', 'stage_claims', 'payer_type')
  ) t(test_name, table_name, column_name)
  LEFT JOIN (SELECT table_name, column_name, sum(occurrences) AS k FROM check_accepted_values GROUP BY ALL) x
    ON x.table_name = t.table_name AND x.column_name = t.column_name
), r AS (SELECT 'reconcile_ar_buckets' AS test_name, failure_count AS failures FROM reconcile_ar_buckets),
allt AS (SELECT * FROM n UNION ALL SELECT * FROM u UNION ALL SELECT * FROM a UNION ALL SELECT * FROM r)
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM allt
