-- Number of payers whose bucket balances miss their payer total by more than 0.01.
SELECT count(*) AS failure_count FROM (
  SELECT payer_id, abs(sum(outstanding_balance) - max(payer_total_ar)) AS variance
  FROM ar_aging_mart GROUP BY payer_id
) WHERE variance > 0.01
