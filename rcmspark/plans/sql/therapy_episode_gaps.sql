-- Gaps of more than 30 days between a patient's consecutive therapy spells.
WITH s AS (SELECT * FROM merged_therapy_spells), l AS (
  SELECT patient_id, spell_start, lag(spell_end) OVER (PARTITION BY patient_id ORDER BY spell_start) AS previous_end FROM s
)
SELECT patient_id, previous_end, spell_start AS next_start,
  CAST(datediff('day', previous_end, spell_start) - 1 AS INTEGER) AS gap_days
FROM l WHERE previous_end IS NOT NULL AND datediff('day', previous_end, spell_start) - 1 > 30
