-- Charges and remittance lines matched by charge id, with what is left open.
WITH l AS (SELECT DISTINCT ON (remittance_line_id) CAST(charge_id AS VARCHAR) AS charge_id, paid_amount FROM remittance_lines),
p AS (SELECT charge_id, sum(paid_amount) AS paid, count(*) AS n FROM l WHERE charge_id IS NOT NULL GROUP BY ALL),
a AS (SELECT charge_id, sum(amount) AS adjusted FROM stage_adjustments GROUP BY ALL),
k AS (SELECT charge_id FROM stage_charges UNION SELECT charge_id FROM p),
t AS (
  SELECT k.charge_id, c.claim_id, c.charge_amount AS charged, CAST(COALESCE(p.paid, 0) AS DECIMAL(24,2)) AS paid, CAST(COALESCE(a.adjusted, 0) AS DECIMAL(24,2)) AS adjusted,
    c.charge_id IS NOT NULL AS known, p.n
  FROM k LEFT JOIN stage_charges c ON c.charge_id = k.charge_id LEFT JOIN p ON p.charge_id = k.charge_id LEFT JOIN a ON a.charge_id = k.charge_id
)
SELECT charge_id, claim_id, charged, paid, adjusted, CAST(charged - paid - adjusted AS DECIMAL(24,2)) AS open_amount,
  CASE WHEN NOT known THEN 'UNKNOWN_CHARGE' WHEN n IS NULL THEN 'NO_REMITTANCE' WHEN charged IS NULL THEN 'UNPRICED'
    WHEN charged = paid + adjusted THEN 'SETTLED' WHEN charged > paid + adjusted THEN 'SHORT' ELSE 'OVER' END AS line_status
FROM t
