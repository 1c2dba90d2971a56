-- Open AR by payer type and bucket at each month end of 2024, as if run on that date.
WITH d AS (
  SELECT unnest([DATE '2024-01-31', DATE '2024-02-29', DATE '2024-03-31', DATE '2024-04-30', DATE '2024-05-31',
                 DATE '2024-06-30', DATE '2024-07-31', DATE '2024-08-31', DATE '2024-09-30', DATE '2024-10-31',
                 DATE '2024-11-30', DATE '2024-12-31']) AS as_of
), c AS (
  SELECT * FROM stage_claims
  WHERE outstanding_balance > 0.01
    AND COALESCE(outstanding_balance > 0 AND claim_status_code NOT IN ('PAID', 'WRITTEN_OFF', 'VOID'), false)
), x AS (
  SELECT d.as_of, c.claim_id, c.payer_type, c.outstanding_balance,
    datediff('day', c.billed_date, COALESCE(c.paid_date, d.as_of)) AS age
  FROM c, d WHERE c.billed_date <= d.as_of
)
SELECT as_of, payer_type,
  CASE WHEN age BETWEEN 0 AND 30 THEN '0-30' WHEN age BETWEEN 31 AND 60 THEN '31-60'
       WHEN age BETWEEN 61 AND 90 THEN '61-90' ELSE '90+' END AS ar_aging_bucket,
  count(DISTINCT claim_id) AS claim_count, CAST(sum(outstanding_balance) AS DECIMAL(24,2)) AS outstanding_balance
FROM x GROUP BY ALL
