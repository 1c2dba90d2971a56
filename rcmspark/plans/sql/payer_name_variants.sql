-- Payer ids under more than one name or type spelling, with the most frequent name.
WITH c AS (SELECT * FROM stage_claims WHERE payer_id IS NOT NULL), n AS (
  SELECT payer_id, payer_name, count(*) AS k FROM c WHERE payer_name IS NOT NULL GROUP BY ALL
), top AS (
  SELECT payer_id, payer_name AS top_name FROM (
    SELECT *, row_number() OVER (PARTITION BY payer_id ORDER BY k DESC, payer_name ASC) AS r FROM n) WHERE r = 1
), v AS (
  SELECT payer_id, count(DISTINCT payer_name) AS name_variants, count(DISTINCT payer_type) AS type_variants,
    count(*) AS claims FROM c GROUP BY payer_id
)
SELECT v.payer_id, v.name_variants, v.type_variants, v.claims, top.top_name
FROM v LEFT JOIN top ON v.payer_id = top.payer_id
WHERE v.name_variants > 1 OR v.type_variants > 1
