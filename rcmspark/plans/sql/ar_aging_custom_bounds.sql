-- Open AR by payer and bucket under bounds 15/45/75.
WITH a AS (
  SELECT claim_id, payer_id, outstanding_balance,
    datediff('day', billed_date, COALESCE(paid_date, DATE '2025-01-01')) AS age
  FROM claims_with_aging WHERE is_open_ar
)
SELECT payer_id,
  CASE WHEN age BETWEEN 0 AND 15 THEN '0-15' WHEN age BETWEEN 16 AND 45 THEN '16-45'
       WHEN age BETWEEN 46 AND 75 THEN '46-75' ELSE '75+' END AS ar_aging_bucket,
  CAST(CASE WHEN age BETWEEN 0 AND 15 THEN 1 WHEN age BETWEEN 16 AND 45 THEN 2
       WHEN age BETWEEN 46 AND 75 THEN 3 ELSE 4 END AS INTEGER) AS ar_aging_bucket_order,
  count(DISTINCT claim_id) AS claim_count, CAST(sum(outstanding_balance) AS DECIMAL(24,2)) AS outstanding_balance
FROM a GROUP BY ALL
