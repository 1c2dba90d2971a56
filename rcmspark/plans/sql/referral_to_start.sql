-- Referrals, starts and mean days to start per referral month.
SELECT CAST(date_trunc('month', referral_date) AS DATE) AS referral_month, count(*) AS referrals,
  count(start_date) AS starts,
  CAST(CAST((20000 * count(start_date) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS start_rate_pct,
  avg(datediff('day', referral_date, start_date)) AS avg_days_to_start
FROM stage_referrals WHERE referral_date IS NOT NULL GROUP BY 1
