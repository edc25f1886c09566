-- Rows, distinct users and distinct days per table and week.
WITH a AS (
  SELECT 'prints' AS table_name, day AS d, user_id FROM prints
  UNION ALL SELECT 'taps', day, user_id FROM taps
  UNION ALL SELECT 'pays', pay_date, user_id FROM pays
)
SELECT table_name, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS rows,
       count(DISTINCT user_id) AS users, count(DISTINCT d) AS days
FROM a GROUP BY 1, 2
