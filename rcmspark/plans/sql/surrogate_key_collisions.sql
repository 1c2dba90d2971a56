-- Mart rows sharing a surrogate key.
SELECT 'ar_aging_mart' AS table_name, aging_id AS surrogate_key, count(*) AS rows,
  count(DISTINCT COALESCE(payer_name, '<null>') || CASE WHEN payer_name IS NULL THEN '#n' ELSE '#v' END) AS variants
FROM ar_aging_mart GROUP BY aging_id HAVING count(*) > 1
UNION ALL
SELECT 'denial_summary_mart', denial_summary_id, count(*),
  count(DISTINCT (payer_name, denial_reason_description))
FROM denial_summary_mart GROUP BY denial_summary_id HAVING count(*) > 1
