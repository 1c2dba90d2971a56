-- Open AR by payer and bucket with totals, shares and open-denial exposure.
-- Ratios are worked in integer cents and rounded half-up exactly.
WITH g AS (
  SELECT payer_id, payer_name, payer_type, ar_aging_bucket, ar_aging_bucket_order,
    count(DISTINCT claim_id) AS claim_count,
    count(DISTINCT patient_id) AS patient_count,
    CAST(sum(outstanding_balance) * 100 AS HUGEINT) AS bal_c,
    count(*) AS row_count,
    CAST(sum(billed_amount) AS DECIMAL(24,2)) AS total_billed,
    count(*) FILTER (WHERE has_open_denial) AS claims_with_open_denial,
    CAST(COALESCE(sum(outstanding_balance) FILTER (WHERE has_open_denial), 0) AS DECIMAL(24,2)) AS balance_with_open_denial
  FROM claims_with_aging
  WHERE is_open_ar
  GROUP BY ALL
), t AS (
  SELECT *, sum(bal_c) OVER (PARTITION BY payer_id) AS payer_c, sum(bal_c) OVER () AS grand_c FROM g
)
SELECT
  md5(COALESCE(payer_id, '_null_') || '-' || COALESCE(ar_aging_bucket, '_null_')) AS aging_id,
  payer_id, payer_name, payer_type, ar_aging_bucket, ar_aging_bucket_order,
  claim_count, patient_count,
  CAST(CAST(bal_c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,2)) AS outstanding_balance,
  CAST(CAST(sign(bal_c) * ((2 * abs(bal_c) + row_count) // (2 * row_count)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,2)) AS avg_balance_per_claim,
  total_billed,
  CAST(CAST(payer_c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,2)) AS payer_total_ar,
  CAST(CAST(grand_c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,2)) AS grand_total_ar,
  CASE WHEN payer_c <> 0 THEN CAST(CAST(sign(bal_c) * sign(payer_c) * ((20000 * abs(bal_c) + abs(payer_c)) // (2 * abs(payer_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS pct_of_payer_ar,
  CASE WHEN grand_c <> 0 THEN CAST(CAST(sign(bal_c) * sign(grand_c) * ((20000 * abs(bal_c) + abs(grand_c)) // (2 * abs(grand_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS pct_of_total_ar,
  claims_with_open_denial,
  balance_with_open_denial,
  CASE WHEN claim_count <> 0 THEN CAST(CAST((20000 * claims_with_open_denial + claim_count) // (2 * claim_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS open_denial_rate_pct,
  TIMESTAMP '2025-01-01 00:00:00' AS refreshed_at
FROM t
