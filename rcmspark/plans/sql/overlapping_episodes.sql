-- Pairs of a patient's episodes sharing a covered day.
WITH e AS (SELECT therapy_id, patient_id, therapy_type, start_date, COALESCE(end_date, DATE '2025-01-01') AS cover_end FROM stage_therapies WHERE start_date IS NOT NULL AND patient_id IS NOT NULL), c AS (SELECT * FROM e WHERE cover_end >= start_date)
SELECT a.patient_id, a.therapy_id AS first_therapy_id, b.therapy_id AS second_therapy_id,
  CAST(datediff('day', greatest(a.start_date, b.start_date), least(a.cover_end, b.cover_end)) + 1 AS INTEGER) AS overlap_days,
  COALESCE(a.therapy_type = b.therapy_type, false) AS same_type
FROM c a JOIN c b ON a.patient_id = b.patient_id AND a.therapy_id < b.therapy_id
WHERE greatest(a.start_date, b.start_date) <= least(a.cover_end, b.cover_end)
