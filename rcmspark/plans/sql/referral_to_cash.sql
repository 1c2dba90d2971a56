-- Claims and cash of each started referral: every claim looks up its patient's latest start.
WITH r AS (SELECT * FROM stage_referrals WHERE patient_id IS NOT NULL AND start_date IS NOT NULL),
owned AS (
  SELECT c.claim_id, c.billed_amount, c.billed_date, arg_max(r.referral_id, (r.start_date, r.referral_id)) AS referral_id
  FROM stage_claims c JOIN r ON r.patient_id = c.patient_id AND r.start_date <= c.service_date GROUP BY ALL
),
cash AS (SELECT o.referral_id, sum(p.payment_amount) AS cash, min(p.posted_date) FILTER (p.payment_amount > 0) AS first_cash_date
  FROM owned o JOIN stage_payments p ON p.claim_id = o.claim_id GROUP BY ALL),
billed AS (SELECT referral_id, count(*) AS claims, sum(billed_amount) AS billed, min(billed_date) AS first_billed_date FROM owned GROUP BY ALL)
SELECT r.referral_id, r.patient_id, r.referral_source, r.therapy_type, r.referral_date, r.start_date, COALESCE(b.claims, 0) AS claims,
  CAST(COALESCE(b.billed, 0) AS DECIMAL(24,2)) AS billed, CAST(COALESCE(c.cash, 0) AS DECIMAL(24,2)) AS cash, b.first_billed_date, c.first_cash_date,
  r.start_date - r.referral_date AS days_to_start, c.first_cash_date - r.referral_date AS days_to_cash
FROM r LEFT JOIN billed b ON b.referral_id = r.referral_id LEFT JOIN cash c ON c.referral_id = r.referral_id
