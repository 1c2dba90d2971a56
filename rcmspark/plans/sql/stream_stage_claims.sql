-- The streamed current-claims table equals staging over all versions, without load stamps.
SELECT * EXCLUDE (_loaded_at) FROM stage_claims
