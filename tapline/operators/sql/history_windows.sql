-- Each table's newest week and history weeks, with the rows in each.
WITH dated AS (
  SELECT 'prints' AS t, day AS d FROM prints UNION ALL SELECT 'taps', day FROM taps
  UNION ALL SELECT 'pays', pay_date FROM pays
), wk AS (SELECT DISTINCT t, CAST(date_trunc('week', d) AS DATE) AS w FROM dated),
ranked AS (
  SELECT t, w, row_number() OVER (PARTITION BY t ORDER BY w DESC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY t) AS n FROM wk
), roles AS (
  SELECT t, w, 'history' AS role FROM ranked WHERE w IS NOT NULL AND (n <= 3 OR r BETWEEN 2 AND 4)
  UNION ALL SELECT t, max(w), 'latest' FROM wk WHERE w IS NOT NULL GROUP BY t
), cnt AS (SELECT t, CAST(date_trunc('week', d) AS DATE) AS w, count(*) AS rows FROM dated GROUP BY 1, 2)
SELECT roles.t AS table_name, roles.w AS week_start, role, cnt.rows
FROM roles JOIN cnt ON roles.t = cnt.t AND roles.w = cnt.w
