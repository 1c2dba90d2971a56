-- Billed amounts times the rate collected so many months after billing.
WITH rates AS (SELECT payer_type, months_after, CAST(sum(cash) AS DOUBLE) / nullif(CAST(sum(billed) AS DOUBLE), 0) AS rate FROM collection_waterfall GROUP BY ALL),
b AS (SELECT *, CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS forecast_month FROM (SELECT DISTINCT billing_month, payer_type, billed FROM collection_waterfall))
SELECT b.forecast_month, b.payer_type, sum(CAST(b.billed AS DOUBLE) * COALESCE(r.rate, 0)) AS expected_cash
FROM b LEFT JOIN rates r ON r.payer_type IS NOT DISTINCT FROM b.payer_type AND r.months_after = date_diff('month', b.billing_month, b.forecast_month)
GROUP BY ALL
