-- The ten payers with the most open AR and their share of all open AR.
WITH p AS (
  SELECT payer_id, sum(outstanding_balance) AS open_ar, count(DISTINCT claim_id) AS claim_count
  FROM claims_with_aging WHERE is_open_ar GROUP BY payer_id
), t AS (SELECT CAST(sum(open_ar) * 100 AS HUGEINT) AS total_c FROM p)
SELECT CAST(row_number() OVER (ORDER BY open_ar DESC, payer_id ASC) AS INTEGER) AS rank, payer_id,
  CAST(open_ar AS DECIMAL(24,2)) AS open_ar, claim_count,
  CASE WHEN total_c <> 0 THEN CAST(CAST(sign(open_ar) * sign(total_c) * ((20000 * abs(CAST(open_ar * 100 AS HUGEINT)) + abs(total_c)) // (2 * abs(total_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS pct_of_total
FROM p, t WHERE payer_id IS NOT NULL
ORDER BY open_ar DESC, payer_id ASC LIMIT 10
