-- Pending referrals not started by 2025-01-01, by type and whole weeks waited.
SELECT therapy_type, CAST(floor(datediff('day', referral_date, DATE '2025-01-01') / 7) AS INTEGER) AS weeks_waiting,
  count(*) AS referrals
FROM stage_referrals
WHERE referral_date <= DATE '2025-01-01' AND start_date IS NULL AND referral_status = 'PENDING'
GROUP BY ALL
