-- Nearest-rank median and 90th percentile of days to resolve, per category.
WITH r AS (
  SELECT denial_category, CAST(datediff('day', denial_date, resolved_date) AS INTEGER) AS days
  FROM stage_denials WHERE resolved_date IS NOT NULL AND denial_date IS NOT NULL
), k AS (
  SELECT denial_category, days,
    count(*) OVER (PARTITION BY denial_category ORDER BY days RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
    count(*) OVER (PARTITION BY denial_category) AS n
  FROM r
)
SELECT denial_category, count(*) AS resolved,
  min(days) FILTER (WHERE 2 * at_or_below >= n) AS p50_days,
  min(days) FILTER (WHERE 10 * at_or_below >= 9 * n) AS p90_days,
  min(days) AS min_days, max(days) AS max_days
FROM k GROUP BY denial_category
