-- Collection curve per billing month and payer type; each month sums the postings up to it.
WITH c AS (
  SELECT claim_id, CAST(date_trunc('month', billed_date) AS DATE) AS billing_month, payer_type, billed_amount
  FROM stage_claims WHERE billed_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
), g AS (SELECT billing_month, payer_type, CAST(COALESCE(sum(billed_amount), 0) AS DECIMAL(24,2)) AS billed FROM c GROUP BY ALL),
grid AS (SELECT *, unnest(generate_series(0, date_diff('month', billing_month, DATE '2024-12-01'))) AS months_after FROM g),
cash AS (
  SELECT c.billing_month, c.payer_type, greatest(0, date_diff('month', c.billing_month, p.posted_date)) AS months_after, sum(p.payment_amount) AS cash
  FROM c JOIN stage_payments p ON p.claim_id = c.claim_id WHERE p.posted_date < DATE '2025-01-01' GROUP BY ALL
), t AS (
  SELECT grid.billing_month, grid.payer_type, grid.months_after, grid.billed, COALESCE(sum(cash.cash) FILTER (cash.months_after = grid.months_after), 0) AS cash,
    COALESCE(sum(cash.cash), 0) AS cumulative_cash
  FROM grid LEFT JOIN cash ON cash.billing_month = grid.billing_month AND cash.payer_type IS NOT DISTINCT FROM grid.payer_type AND cash.months_after <= grid.months_after
  GROUP BY ALL
)
SELECT billing_month, payer_type, CAST(months_after AS INTEGER) AS months_after, billed, CAST(cash AS DECIMAL(24,2)) AS cash, CAST(cumulative_cash AS DECIMAL(24,2)) AS cumulative_cash,
  CAST(CASE WHEN billed <> 0 THEN CAST(sign(cumulative_cash) * sign(billed) * ((CAST(abs(cumulative_cash) * 100 AS HUGEINT) * 20000 + CAST(abs(billed) * 100 AS HUGEINT)) // (2 * CAST(abs(billed) * 100 AS HUGEINT))) AS DECIMAL(24,2)) / 100 END AS DECIMAL(24,2)) AS collected_pct
FROM t
