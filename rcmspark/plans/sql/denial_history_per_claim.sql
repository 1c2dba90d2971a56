-- All-time denial rows, latest denial date and any open denial, per claim.
SELECT claim_id, count(*) AS total_denials, max(denial_date) AS most_recent_denial_date,
  bool_or(is_open) AS has_open_denial
FROM stage_denials WHERE claim_id IS NOT NULL GROUP BY claim_id
