-- Share of staged claims denied at least once, per claim payer_id.
SELECT c.payer_id, count(DISTINCT c.claim_id) AS claims,
  count(DISTINCT c.claim_id) FILTER (WHERE dc.claim_id IS NOT NULL) AS denied_claims,
  CASE WHEN count(DISTINCT c.claim_id) <> 0 THEN CAST(CAST(
    (20000 * count(DISTINCT c.claim_id) FILTER (WHERE dc.claim_id IS NOT NULL) + count(DISTINCT c.claim_id))
    // (2 * count(DISTINCT c.claim_id)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS denial_rate_pct
FROM stage_claims c
LEFT JOIN (SELECT DISTINCT claim_id FROM stage_denials WHERE claim_id IS NOT NULL) dc ON c.claim_id = dc.claim_id
GROUP BY c.payer_id
