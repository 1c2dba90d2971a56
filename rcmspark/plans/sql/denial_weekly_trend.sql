-- Denials per Monday-start week and category.
SELECT CAST(date_trunc('week', denial_date) AS DATE) AS denial_week, denial_category,
  count(DISTINCT denial_id) AS denial_count, CAST(sum(denied_amount) AS DECIMAL(24,2)) AS denied_amount
FROM stage_denials WHERE denial_date IS NOT NULL GROUP BY ALL
