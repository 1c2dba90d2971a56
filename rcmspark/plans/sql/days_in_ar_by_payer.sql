-- Days in A/R per payer: open AR over average daily billing in the 90 days before 2025-01-01.
WITH u AS (
  SELECT payer_id, outstanding_balance AS ar, CAST(0 AS DECIMAL(14,2)) AS billed FROM claims_with_aging WHERE is_open_ar
  UNION ALL
  SELECT payer_id, CAST(0 AS DECIMAL(14,2)), CAST(COALESCE(billed_amount, 0) AS DECIMAL(14,2)) FROM stage_claims
  WHERE billed_date >= DATE '2024-10-03' AND billed_date < DATE '2025-01-01'
), g AS (
  SELECT payer_id, CAST(sum(ar) AS DECIMAL(24,2)) AS open_ar, CAST(sum(billed) AS DECIMAL(24,2)) AS billed_in_window,
    CAST(sum(ar) * 100 AS HUGEINT) AS ar_c, CAST(sum(billed) * 100 AS HUGEINT) AS b_c
  FROM u GROUP BY payer_id
)
SELECT payer_id, open_ar, billed_in_window,
  CAST(CAST(sign(b_c) * ((2 * abs(b_c) + 90) // 180) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,2)) AS avg_daily_billed,
  CASE WHEN b_c <> 0 THEN CAST(CAST(sign(ar_c) * sign(b_c) * ((2 * 9000 * abs(ar_c) + abs(b_c)) // (2 * abs(b_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2)) END AS days_in_ar
FROM g
