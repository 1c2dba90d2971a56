-- Posted cash per day and payer, reversals apart.
SELECT posted_date, payer_id, count(*) AS payments,
  CAST(COALESCE(sum(payment_amount) FILTER (WHERE payment_amount > 0), 0) AS DECIMAL(24,2)) AS gross_posted,
  CAST(COALESCE(sum(payment_amount) FILTER (WHERE payment_amount < 0), 0) AS DECIMAL(24,2)) AS reversals,
  CAST(COALESCE(sum(payment_amount) FILTER (WHERE payment_amount > 0), 0) + COALESCE(sum(payment_amount) FILTER (WHERE payment_amount < 0), 0) AS DECIMAL(24,2)) AS net_posted
FROM stage_payments WHERE posted_date IS NOT NULL GROUP BY ALL
