-- Appealed denials and mean days to appeal and to resolve, per claim payer and reason code.
WITH a AS (
  SELECT c.payer_id, d.denial_reason_code, d.resolved_date,
    datediff('day', d.denial_date, d.appeal_date) AS to_appeal,
    datediff('day', d.appeal_date, d.resolved_date) AS to_resolve
  FROM stage_denials d LEFT JOIN stage_claims c ON d.claim_id = c.claim_id
  WHERE d.appeal_date IS NOT NULL
), g AS (
  SELECT payer_id, denial_reason_code, count(*) AS appealed, count(resolved_date) AS resolved,
    CAST(sum(to_appeal) AS HUGEINT) AS s1, count(to_appeal) AS n1,
    CAST(sum(to_resolve) AS HUGEINT) AS s2, count(to_resolve) AS n2
  FROM a GROUP BY ALL
)
SELECT payer_id, denial_reason_code, appealed, resolved,
  CASE WHEN n1 > 0 THEN CAST(CAST(sign(s1) * ((2000000 * abs(s1) + n1) // (2 * n1)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) END AS avg_days_to_appeal,
  CASE WHEN n2 > 0 THEN CAST(CAST(sign(s2) * ((2000000 * abs(s2) + n2) // (2 * n2)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) END AS avg_days_appeal_to_resolve
FROM g
