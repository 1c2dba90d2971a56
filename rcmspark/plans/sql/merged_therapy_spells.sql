-- Each patient's overlapping or touching episodes merged into spells.
WITH e AS (SELECT therapy_id, patient_id, therapy_type, start_date, COALESCE(end_date, DATE '2025-01-01') AS cover_end FROM stage_therapies WHERE start_date IS NOT NULL AND patient_id IS NOT NULL),
c AS (SELECT * FROM e WHERE cover_end >= start_date),
o AS (
  SELECT *, max(cover_end) OVER (PARTITION BY patient_id ORDER BY start_date, cover_end
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM c
), s AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_date > prev_end + 1 THEN 1 ELSE 0 END)
    OVER (PARTITION BY patient_id ORDER BY start_date, cover_end ROWS UNBOUNDED PRECEDING) AS spell
  FROM o
)
SELECT patient_id, min(start_date) AS spell_start, max(cover_end) AS spell_end,
  CAST(datediff('day', min(start_date), max(cover_end)) + 1 AS INTEGER) AS spell_days, count(*) AS episodes
FROM s GROUP BY patient_id, spell
