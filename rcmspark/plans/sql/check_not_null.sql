-- NULL counts per required column of staged claims and both marts.
WITH c AS (
  SELECT 'stage_claims' AS table_name, 'claim_id' AS column_name, count(*) FILTER (WHERE claim_id IS NULL) AS null_count FROM stage_claims
  UNION ALL SELECT 'stage_claims', 'payer_id', count(*) FILTER (WHERE payer_id IS NULL) FROM stage_claims
  UNION ALL SELECT 'stage_claims', 'billed_date', count(*) FILTER (WHERE billed_date IS NULL) FROM stage_claims
  UNION ALL SELECT 'stage_claims', 'billed_amount', count(*) FILTER (WHERE billed_amount IS NULL) FROM stage_claims
  UNION ALL SELECT 'ar_aging_mart', 'aging_id', count(*) FILTER (WHERE aging_id IS NULL) FROM ar_aging_mart
  UNION ALL SELECT 'ar_aging_mart', 'payer_id', count(*) FILTER (WHERE payer_id IS NULL) FROM ar_aging_mart
  UNION ALL SELECT 'ar_aging_mart', 'ar_aging_bucket', count(*) FILTER (WHERE ar_aging_bucket IS NULL) FROM ar_aging_mart
  UNION ALL SELECT 'ar_aging_mart', 'outstanding_balance', count(*) FILTER (WHERE outstanding_balance IS NULL) FROM ar_aging_mart
  UNION ALL SELECT 'denial_summary_mart', 'denial_summary_id', count(*) FILTER (WHERE denial_summary_id IS NULL) FROM denial_summary_mart
  UNION ALL SELECT 'denial_summary_mart', 'denial_month', count(*) FILTER (WHERE denial_month IS NULL) FROM denial_summary_mart
  UNION ALL SELECT 'denial_summary_mart', 'denial_count', count(*) FILTER (WHERE denial_count IS NULL) FROM denial_summary_mart
)
SELECT table_name, column_name, null_count, null_count = 0 AS passed FROM c
