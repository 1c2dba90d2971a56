-- The name and type that most of a payer's claims carry, whatever their case and spacing.
WITH c AS (
  SELECT payer_id, nullif(trim(regexp_replace(payer_name, '[ \t\n\r\x{A0}]+', ' ', 'g'), ' '), '') AS name,
    upper(nullif(trim(regexp_replace(payer_type, '[ \t\n\r\x{A0}]+', ' ', 'g'), ' '), '')) AS type
  FROM stage_claims WHERE payer_id IS NOT NULL
), names AS (
  SELECT payer_id, upper(name) AS form, count(*) AS n FROM c WHERE name IS NOT NULL GROUP BY payer_id, upper(name)
  QUALIFY row_number() OVER (PARTITION BY payer_id ORDER BY count(*) DESC, upper(name)) = 1
), spellings AS (
  SELECT c.payer_id, c.name FROM c JOIN names ON names.payer_id = c.payer_id AND names.form = upper(c.name) GROUP BY c.payer_id, c.name
  QUALIFY row_number() OVER (PARTITION BY c.payer_id ORDER BY count(*) DESC, c.name) = 1
), types AS (
  SELECT payer_id, type FROM c WHERE type IS NOT NULL GROUP BY payer_id, type QUALIFY row_number() OVER (PARTITION BY payer_id ORDER BY count(*) DESC, type) = 1
)
SELECT c.payer_id, s.name AS payer_name, t.type AS payer_type, count(*) AS claims
FROM c LEFT JOIN spellings s ON s.payer_id = c.payer_id LEFT JOIN types t ON t.payer_id = c.payer_id GROUP BY ALL
