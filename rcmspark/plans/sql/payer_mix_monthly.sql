-- Billed amount per month and payer type with the share of the month.
WITH g AS (
  SELECT CAST(date_trunc('month', billed_date) AS DATE) AS billing_month, payer_type,
    count(DISTINCT claim_id) AS claims, CAST(COALESCE(sum(billed_amount), 0) AS DECIMAL(24,2)) AS billed
  FROM stage_claims WHERE billed_date IS NOT NULL GROUP BY ALL
), t AS (SELECT *, CAST(sum(billed) OVER (PARTITION BY billing_month) * 100 AS HUGEINT) AS month_c, CAST(billed * 100 AS HUGEINT) AS b_c FROM g)
SELECT billing_month, payer_type, claims, billed,
  CASE WHEN month_c <> 0 THEN CAST(CAST(sign(b_c) * sign(month_c) * ((20000 * abs(b_c) + abs(month_c)) // (2 * abs(month_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS share_pct
FROM t
