-- Denials of the last 90 days by month, claim payer and reason, with rates and a running total.
WITH j AS (
  SELECT d.*, CAST(date_trunc('month', d.denial_date) AS DATE) AS denial_month,
         c.payer_id AS c_payer_id, c.payer_name, c.payer_type
  FROM stage_denials d LEFT JOIN stage_claims c ON d.claim_id = c.claim_id
  WHERE d.denial_date >= DATE '2024-10-03'
), g AS (
  SELECT denial_month, c_payer_id AS payer_id, payer_name, payer_type,
    denial_reason_code, denial_reason_description, denial_category,
    count(DISTINCT denial_id) AS denial_count,
    count(DISTINCT claim_id) AS affected_claims,
    count(DISTINCT patient_id) AS affected_patients,
    CAST(sum(denied_amount) AS DECIMAL(24,2)) AS total_denied_amount,
    CAST(sum(denied_amount) * 100 AS HUGEINT) AS denied_c,
    count(denied_amount) AS denied_n,
    CAST(sum(recovered_amount) AS DECIMAL(24,2)) AS total_recovered_amount,
    CAST(sum(recovered_amount) * 100 AS HUGEINT) AS recovered_c,
    count(*) FILTER (WHERE is_recovered) AS recovered_count,
    count(*) FILTER (WHERE is_open) AS open_count,
    CAST(sum(datediff('day', denial_date, resolved_date)) FILTER (WHERE resolved_date IS NOT NULL) AS HUGEINT) AS days_sum,
    count(datediff('day', denial_date, resolved_date)) FILTER (WHERE resolved_date IS NOT NULL) AS days_n
  FROM j GROUP BY ALL
)
SELECT
  md5(COALESCE(CAST(denial_month AS VARCHAR), '_null_') || '-' || COALESCE(payer_id, '_null_') || '-' || COALESCE(denial_reason_code, '_null_')) AS denial_summary_id,
  denial_month, payer_id, payer_name, payer_type, denial_reason_code, denial_reason_description, denial_category,
  denial_count, affected_claims, affected_patients, total_denied_amount,
  CASE WHEN denied_n > 0 THEN CAST(CAST(sign(denied_c) * ((20000 * abs(denied_c) + denied_n) // (2 * denied_n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) END AS avg_denied_amount,
  total_recovered_amount, recovered_count, open_count,
  CASE WHEN denial_count <> 0 THEN CAST(CAST((20000 * recovered_count + denial_count) // (2 * denial_count) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS recovery_rate_pct,
  CASE WHEN denied_c <> 0 THEN CAST(CAST(sign(recovered_c) * sign(denied_c) * ((20000 * abs(recovered_c) + abs(denied_c)) // (2 * abs(denied_c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END AS recovery_dollar_rate_pct,
  CASE WHEN days_n > 0 THEN CAST(CAST(sign(days_sum) * ((2000000 * abs(days_sum) + days_n) // (2 * days_n)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(20,6)) END AS avg_days_to_resolve,
  CAST(sum(total_denied_amount) OVER (PARTITION BY payer_id ORDER BY denial_month ASC NULLS LAST,
    denial_reason_code ASC NULLS LAST, denial_reason_description ASC NULLS LAST, denial_category ASC NULLS LAST,
    payer_name ASC NULLS LAST, payer_type ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS cumulative_denied_by_payer,
  TIMESTAMP '2025-01-01 00:00:00' AS refreshed_at
FROM g
