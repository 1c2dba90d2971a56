-- Denial ids loaded more than once.
WITH v AS (
  SELECT denial_id, count(*) AS distinct_versions
  FROM (SELECT DISTINCT * EXCLUDE (_loaded_at) FROM stage_denials) GROUP BY denial_id
)
SELECT d.denial_id, count(*) AS occurrences, any_value(v.distinct_versions) AS distinct_versions,
  CAST(sum(d.denied_amount) - max(d.denied_amount) AS DECIMAL(24,2)) AS extra_denied_amount
FROM stage_denials d JOIN v ON d.denial_id = v.denial_id
GROUP BY d.denial_id HAVING count(*) > 1
