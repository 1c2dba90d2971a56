-- Per claim: distinct raw versions, update-time range, NULL-stamped versions, status change.
WITH v AS (SELECT DISTINCT * FROM raw_claims WHERE claim_id IS NOT NULL), h AS (
  SELECT CAST(claim_id AS VARCHAR) AS claim_id, count(*) AS version_count,
    CAST(min(updated_at) AS TIMESTAMP) AS first_updated_at, CAST(max(updated_at) AS TIMESTAMP) AS last_updated_at,
    count(*) FILTER (WHERE updated_at IS NULL) AS null_updated_versions,
    count(DISTINCT upper(trim(claim_status_code, ' '))) + CAST(bool_or(claim_status_code IS NULL) AS INTEGER) > 1 AS status_changed
  FROM v GROUP BY 1
)
SELECT h.claim_id, h.version_count, h.first_updated_at, h.last_updated_at, h.null_updated_versions,
  c.claim_status_code AS current_status, h.status_changed
FROM h LEFT JOIN stage_claims c ON h.claim_id = c.claim_id
