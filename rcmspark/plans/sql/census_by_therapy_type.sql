-- Distinct patients per therapy type on each day of 2024 with any.
WITH e AS (SELECT therapy_id, patient_id, therapy_type, start_date, COALESCE(end_date, DATE '2025-01-01') AS cover_end FROM stage_therapies WHERE start_date IS NOT NULL AND patient_id IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS census_date)
SELECT d.census_date, e.therapy_type, count(DISTINCT e.patient_id) AS census
FROM d JOIN e ON d.census_date BETWEEN e.start_date AND e.cover_end
GROUP BY ALL
