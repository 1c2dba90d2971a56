-- Balances per payer name in the four fixed aging ranges, and the total.
SELECT payer_name,
  CAST(COALESCE(sum(outstanding_balance) FILTER (WHERE days_outstanding BETWEEN 0 AND 30), 0) AS DECIMAL(24,2)) AS bucket_0_30,
  CAST(COALESCE(sum(outstanding_balance) FILTER (WHERE days_outstanding BETWEEN 31 AND 60), 0) AS DECIMAL(24,2)) AS bucket_31_60,
  CAST(COALESCE(sum(outstanding_balance) FILTER (WHERE days_outstanding BETWEEN 61 AND 90), 0) AS DECIMAL(24,2)) AS bucket_61_90,
  CAST(COALESCE(sum(outstanding_balance) FILTER (WHERE days_outstanding > 90), 0) AS DECIMAL(24,2)) AS bucket_90_plus,
  CAST(sum(outstanding_balance) AS DECIMAL(24,2)) AS total_ar
FROM claims_with_aging
GROUP BY payer_name
