-- Staged denials aged to 2025-01-01 in buckets 0-15, 16-45, 46-75, 75+.
SELECT denial_id, CAST(datediff('day', denial_date, DATE '2025-01-01') AS INTEGER) AS age_days,
  CASE WHEN datediff('day', denial_date, DATE '2025-01-01') BETWEEN 0 AND 15 THEN '0-15'
       WHEN datediff('day', denial_date, DATE '2025-01-01') BETWEEN 16 AND 45 THEN '16-45'
       WHEN datediff('day', denial_date, DATE '2025-01-01') BETWEEN 46 AND 75 THEN '46-75' ELSE '75+' END AS bucket,
  CAST(CASE WHEN datediff('day', denial_date, DATE '2025-01-01') BETWEEN 0 AND 15 THEN 1
       WHEN datediff('day', denial_date, DATE '2025-01-01') BETWEEN 16 AND 45 THEN 2
       WHEN datediff('day', denial_date, DATE '2025-01-01') BETWEEN 46 AND 75 THEN 3 ELSE 4 END AS INTEGER) AS bucket_order
FROM stage_denials
