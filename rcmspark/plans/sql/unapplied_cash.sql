-- Postings on no claim by month and method.
SELECT CAST(date_trunc('month', posted_date) AS DATE) AS posting_month, payment_method, count(*) AS postings,
  CAST(sum(payment_amount) AS DECIMAL(24,2)) AS amount
FROM stage_payments WHERE claim_id IS NULL AND posted_date IS NOT NULL GROUP BY ALL
