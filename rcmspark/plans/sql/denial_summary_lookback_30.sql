-- Denials of the last 30 days by month, claim payer id and reason code.
SELECT CAST(date_trunc('month', d.denial_date) AS DATE) AS denial_month, c.payer_id, d.denial_reason_code,
  count(DISTINCT d.denial_id) AS denial_count,
  CAST(sum(d.denied_amount) AS DECIMAL(24,2)) AS total_denied_amount
FROM stage_denials d LEFT JOIN stage_claims c ON d.claim_id = c.claim_id
WHERE d.denial_date >= DATE '2024-12-02'
GROUP BY ALL
