-- Every covered and every billed day of an episode as a row of its own.
WITH e AS (
  SELECT therapy_id, patient_id, start_date, least(COALESCE(end_date, DATE '2025-01-01'), DATE '2024-12-31') AS last_day
  FROM stage_therapies WHERE start_date IS NOT NULL AND patient_id IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
), b AS (SELECT CAST(therapy_id AS VARCHAR) AS therapy_id, * EXCLUDE (therapy_id) FROM per_diem_charges),
days AS (
  SELECT therapy_id, CAST(unnest(generate_series(start_date, last_day, INTERVAL 1 DAY)) AS DATE) AS day, 1 AS own, 0 AS billed FROM e WHERE start_date <= last_day
  UNION ALL
  SELECT therapy_id, CAST(unnest(generate_series(from_date, least(to_date, DATE '2024-12-31'), INTERVAL 1 DAY)) AS DATE), 0, 1 FROM b WHERE from_date <= to_date
), per_day AS (SELECT therapy_id, day, sum(own) AS own, sum(billed) AS billed FROM days GROUP BY ALL),
f AS (
  SELECT therapy_id, count(*) FILTER (own > 0) AS covered_days, count(*) FILTER (own > 0 AND billed = 0) AS unbilled_days,
    count(*) FILTER (own = 0) AS outside_days, count(*) FILTER (billed > 1) AS double_billed_days FROM per_day GROUP BY ALL
), r AS (
  SELECT therapy_id, sum(units) AS billed_units, first(daily_rate ORDER BY from_date DESC, daily_rate DESC) FILTER (from_date IS NOT NULL AND daily_rate IS NOT NULL) AS rate
  FROM b GROUP BY ALL
)
SELECT e.therapy_id, e.patient_id, f.covered_days, f.unbilled_days, f.outside_days, f.double_billed_days, CAST(COALESCE(r.billed_units, 0) AS BIGINT) AS billed_units,
  CAST(f.unbilled_days * r.rate AS DECIMAL(24,2)) AS unbilled_amount
FROM e JOIN f ON f.therapy_id = e.therapy_id LEFT JOIN r ON r.therapy_id = e.therapy_id WHERE f.covered_days > 0
