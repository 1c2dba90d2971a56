-- Appeal outcomes and dollars per denial category.
SELECT denial_category, count(*) AS denials,
  count(*) FILTER (WHERE appeal_status IN ('PENDING', 'UPHELD', 'OVERTURNED')) AS appealed,
  count(*) FILTER (WHERE appeal_status = 'OVERTURNED') AS overturned,
  CAST(sum(denied_amount) AS DECIMAL(24,2)) AS denied_amount,
  CAST(sum(recovered_amount) AS DECIMAL(24,2)) AS recovered_amount,
  CASE WHEN count(*) FILTER (WHERE appeal_status IN ('PENDING', 'UPHELD', 'OVERTURNED')) <> 0 THEN CAST(CAST(
    (20000 * count(*) FILTER (WHERE appeal_status = 'OVERTURNED') + count(*) FILTER (WHERE appeal_status IN ('PENDING', 'UPHELD', 'OVERTURNED')))
    // (2 * count(*) FILTER (WHERE appeal_status IN ('PENDING', 'UPHELD', 'OVERTURNED'))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS overturn_rate_pct
FROM stage_denials GROUP BY denial_category
