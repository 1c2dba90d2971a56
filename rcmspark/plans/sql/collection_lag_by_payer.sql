-- Billing-to-payment lag per payer: count, mean, exact median.
SELECT payer_id, count(*) AS paid_claims, avg(datediff('day', billed_date, paid_date)) AS mean_lag,
  CAST(median(datediff('day', billed_date, paid_date)) AS DOUBLE) AS median_lag
FROM stage_claims WHERE billed_date IS NOT NULL AND paid_date IS NOT NULL GROUP BY payer_id
