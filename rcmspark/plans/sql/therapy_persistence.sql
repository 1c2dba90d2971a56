-- Kaplan-Meier estimate per therapy type, counting the episodes at risk for each length.
WITH e AS (
  SELECT therapy_type, COALESCE(end_date <= DATE '2025-01-01', false) AS ended, least(COALESCE(end_date, DATE '2025-01-01'), DATE '2025-01-01') - start_date + 1 AS days
  FROM stage_therapies WHERE start_date <= DATE '2025-01-01' AND (end_date IS NULL OR end_date >= start_date)
), d AS (SELECT therapy_type, days, count(*) AS ended FROM e WHERE ended GROUP BY ALL),
r AS (SELECT d.therapy_type, d.days, d.ended, count(*) AS at_risk FROM d JOIN e ON e.therapy_type IS NOT DISTINCT FROM d.therapy_type AND e.days >= d.days GROUP BY ALL)
SELECT therapy_type, CAST(days AS INTEGER) AS days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY therapy_type ORDER BY days) AS share_remaining FROM r
