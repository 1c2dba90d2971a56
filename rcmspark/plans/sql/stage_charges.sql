-- One charge line per charge id; the procedure code normalised.
SELECT DISTINCT CAST(charge_id AS VARCHAR) AS charge_id, CAST(claim_id AS VARCHAR) AS claim_id, line_number,
  upper(trim(procedure_code, ' ')) AS procedure_code, service_date, units, charge_amount, created_at
FROM charges
