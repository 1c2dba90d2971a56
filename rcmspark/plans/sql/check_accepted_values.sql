-- Status and category values outside their accepted lists.
SELECT 'stage_denials' AS table_name, 'denial_category' AS column_name, denial_category AS value, count(*) AS occurrences
FROM stage_denials WHERE denial_category IS NOT NULL
  AND denial_category NOT IN ('CLINICAL', 'ADMINISTRATIVE', 'AUTHORIZATION', 'CODING', 'DUPLICATE') GROUP BY 3
UNION ALL
SELECT 'stage_denials', 'appeal_status', appeal_status, count(*) FROM stage_denials
WHERE appeal_status IS NOT NULL AND appeal_status NOT IN ('NOT_APPEALED', 'PENDING', 'UPHELD', 'OVERTURNED') GROUP BY 3
UNION ALL
SELECT 'stage_claims', 'payer_type', payer_type, count(*) FROM stage_claims
WHERE payer_type IS NOT NULL AND payer_type NOT IN
  ('COMMERCIAL', 'MEDICARE', 'MEDICAID', 'MANAGED_MEDICAID', 'TRICARE', 'SELF_PAY', 'WORKERS_COMP') GROUP BY 3
