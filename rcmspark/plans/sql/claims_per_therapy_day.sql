-- Billed amount per distinct therapy day for each patient on therapy.
WITH e AS (SELECT therapy_id, patient_id, therapy_type, start_date, COALESCE(end_date, DATE '2025-01-01') AS cover_end FROM stage_therapies WHERE start_date IS NOT NULL AND patient_id IS NOT NULL),
t AS (
  SELECT patient_id, count(DISTINCT day) AS therapy_days FROM (
    SELECT patient_id, CAST(unnest(generate_series(start_date, cover_end, INTERVAL 1 DAY)) AS DATE) AS day
    FROM e WHERE cover_end >= start_date) GROUP BY patient_id
), b AS (
  SELECT patient_id, CAST(sum(COALESCE(billed_amount, 0)) * 100 AS HUGEINT) AS bc
  FROM stage_claims WHERE patient_id IS NOT NULL GROUP BY patient_id
), j AS (SELECT t.patient_id, t.therapy_days, COALESCE(b.bc, 0) AS bc FROM t LEFT JOIN b ON t.patient_id = b.patient_id)
SELECT patient_id, therapy_days, CAST(CAST(bc AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,2)) AS billed,
  CAST(CAST(sign(bc) * ((2 * abs(bc) + therapy_days) // (2 * therapy_days)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,2)) AS billed_per_day
FROM j
