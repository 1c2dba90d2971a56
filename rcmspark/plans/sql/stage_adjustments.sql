-- One row per entry of a remittance line's adjustments, with its place in the list.
WITH lines AS (SELECT DISTINCT ON (remittance_line_id) * FROM remittance_lines),
entries AS (SELECT *, unnest(generate_series(1, len(adjustments))) AS position FROM lines)
SELECT CAST(remittance_line_id AS VARCHAR) AS remittance_line_id, CAST(position AS INTEGER) AS position,
  CAST(payment_id AS VARCHAR) AS payment_id, CAST(charge_id AS VARCHAR) AS charge_id,
  upper(trim(adjustments[position].reason_code, ' ')) AS reason_code, adjustments[position].amount AS amount
FROM entries WHERE adjustments[position] IS NOT NULL
