-- Per reason code, distinct staged claims denied for it over all staged claims.
WITH n AS (SELECT count(DISTINCT claim_id) AS total FROM stage_claims)
SELECT d.denial_reason_code, count(DISTINCT d.claim_id) AS denied_claims,
  CASE WHEN n.total <> 0 THEN CAST(CAST((20000 * count(DISTINCT d.claim_id) + n.total) // (2 * n.total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS denial_rate_pct
FROM stage_denials d, n
WHERE d.claim_id IN (SELECT claim_id FROM stage_claims)
GROUP BY d.denial_reason_code, n.total
