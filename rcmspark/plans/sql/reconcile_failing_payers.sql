-- Payers whose bucket balances miss their payer total by more than 0.01.
SELECT payer_id, bucket_sum, payer_total, CAST(abs(bucket_sum - payer_total) AS DECIMAL(24,2)) AS variance FROM (
  SELECT payer_id, CAST(sum(outstanding_balance) AS DECIMAL(24,2)) AS bucket_sum,
         CAST(max(payer_total_ar) AS DECIMAL(24,2)) AS payer_total
  FROM ar_aging_mart GROUP BY payer_id
) WHERE abs(bucket_sum - payer_total) > 0.01
