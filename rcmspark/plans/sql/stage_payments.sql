-- One staged posting per payment id; methods normalised.
SELECT DISTINCT
  CAST(payment_id AS VARCHAR) AS payment_id, CAST(claim_id AS VARCHAR) AS claim_id,
  CAST(payer_id AS VARCHAR) AS payer_id, CAST(posted_date AS DATE) AS posted_date,
  CAST(deposit_date AS DATE) AS deposit_date, CAST(payment_amount AS DECIMAL(12,2)) AS payment_amount,
  upper(trim(payment_method, ' ')) AS payment_method, trim(check_number, ' ') AS check_number,
  CAST(created_at AS TIMESTAMP) AS created_at
FROM payments WHERE payment_id IS NOT NULL
