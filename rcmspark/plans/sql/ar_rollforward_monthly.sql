-- Monthly billed, paid, adjusted and the running closing balance, 2022-01 to 2024-12.
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
b AS (
  SELECT CAST(date_trunc('month', billed_date) AS DATE) AS month, sum(COALESCE(billed_amount, 0)) AS billed,
    sum(COALESCE(adjustment_amount, 0)) AS adjusted FROM stage_claims GROUP BY 1
), p AS (
  SELECT CAST(date_trunc('month', posted_date) AS DATE) AS month, sum(COALESCE(paid_amount, 0)) AS paid
  FROM stage_claims WHERE posted_date IS NOT NULL GROUP BY 1
), j AS (
  SELECT m.month, CAST(COALESCE(b.billed, 0) AS DECIMAL(24,2)) AS billed, CAST(COALESCE(p.paid, 0) AS DECIMAL(24,2)) AS paid,
    CAST(COALESCE(b.adjusted, 0) AS DECIMAL(24,2)) AS adjusted
  FROM m LEFT JOIN b ON m.month = b.month LEFT JOIN p ON m.month = p.month
)
SELECT month, billed, paid, adjusted,
  CAST(sum(billed - paid - adjusted) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS closing
FROM j
