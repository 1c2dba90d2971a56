-- Patients covered on each month end from 2022-01 to 2024-12, and those not covered on the previous one.
WITH e AS (SELECT therapy_id, patient_id, therapy_type, start_date, COALESCE(end_date, DATE '2025-01-01') AS cover_end FROM stage_therapies WHERE start_date IS NOT NULL AND patient_id IS NOT NULL),
m AS (SELECT CAST(last_day(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))) AS DATE) AS month_end),
o AS (SELECT month_end, lag(month_end) OVER (ORDER BY month_end) AS prev FROM m),
a AS (SELECT DISTINCT m.month_end, e.patient_id FROM m JOIN e ON m.month_end BETWEEN e.start_date AND e.cover_end)
SELECT o.month_end, count(a.patient_id) AS active,
  count(a.patient_id) FILTER (WHERE p.patient_id IS NULL) AS new_patients
FROM o LEFT JOIN a ON a.month_end = o.month_end
LEFT JOIN a p ON p.patient_id = a.patient_id AND p.month_end = o.prev
GROUP BY o.month_end
