-- Rows stored in each published mart.
SELECT 'mart_rcm' AS schema_name, 'ar_aging_mart' AS table_name, count(*) AS row_count FROM ar_aging_mart
UNION ALL SELECT 'mart_rcm', 'denial_summary_mart', count(*) FROM denial_summary_mart
UNION ALL SELECT 'mart_rcm', 'cash_collections_daily', count(*) FROM cash_collections_daily
UNION ALL SELECT 'mart_clinical', 'patient_census_daily', count(*) FROM patient_census_daily
UNION ALL SELECT 'mart_clinical', 'referral_to_start', count(*) FROM referral_to_start
