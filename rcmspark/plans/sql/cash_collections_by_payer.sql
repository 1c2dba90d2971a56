-- Cash posted per day and claim payer against expected collections, variance and a 5% flag.
WITH g AS (
  SELECT posted_date AS posting_date, payer_id, count(DISTINCT claim_id) AS claims,
    CAST(sum(paid_amount) AS DECIMAL(24,2)) AS cash,
    CAST(sum(COALESCE(allowed_amount, 0) - COALESCE(patient_responsibility, 0)) AS DECIMAL(24,2)) AS expected
  FROM stage_claims WHERE posted_date IS NOT NULL GROUP BY ALL
), v AS (
  SELECT *, CAST(cash - expected AS DECIMAL(24,2)) AS variance,
    CAST((cash - expected) * 100 AS HUGEINT) AS var_c, CAST(expected * 100 AS HUGEINT) AS exp_c FROM g
), p AS (
  SELECT *, CASE WHEN exp_c <> 0 THEN CAST(CAST(sign(var_c) * sign(exp_c) * ((20000 * abs(var_c) + abs(exp_c)) // (2 * abs(exp_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS variance_pct FROM v
)
SELECT posting_date, payer_id, claims, cash, expected, variance, variance_pct, COALESCE(abs(variance_pct) > 5, false) AS flagged FROM p
