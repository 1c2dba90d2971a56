-- Episodes, distinct covered days, first start and last covered day per patient and type.
WITH e AS (SELECT therapy_id, patient_id, therapy_type, start_date, COALESCE(end_date, DATE '2025-01-01') AS cover_end FROM stage_therapies WHERE start_date IS NOT NULL AND patient_id IS NOT NULL),
days AS (
  SELECT patient_id, therapy_type, CAST(unnest(generate_series(start_date, cover_end, INTERVAL 1 DAY)) AS DATE) AS day
  FROM e WHERE cover_end >= start_date
), dd AS (SELECT patient_id, therapy_type, count(DISTINCT day) AS therapy_days, max(day) AS last_day FROM days GROUP BY ALL),
g AS (SELECT patient_id, therapy_type, count(*) AS episodes, min(start_date) AS first_start FROM e GROUP BY ALL)
SELECT g.patient_id, g.therapy_type, g.episodes, COALESCE(dd.therapy_days, 0) AS therapy_days, g.first_start, dd.last_day
FROM g LEFT JOIN dd ON g.patient_id = dd.patient_id AND g.therapy_type IS NOT DISTINCT FROM dd.therapy_type
