-- Start rate and median days to start per referral source.
SELECT referral_source, count(*) AS referrals, count(start_date) AS starts,
  CAST(CAST((20000 * count(start_date) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS start_rate_pct,
  CAST(median(datediff('day', referral_date, start_date)) AS DOUBLE) AS median_days_to_start
FROM stage_referrals GROUP BY referral_source
