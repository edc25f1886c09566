-- Unobserved Mondays strictly inside each table's span of observed weeks.
WITH a AS (
  SELECT DISTINCT 'prints' AS table_name, CAST(date_trunc('week', day) AS DATE) AS w FROM prints WHERE day IS NOT NULL
  UNION SELECT DISTINCT 'taps', CAST(date_trunc('week', day) AS DATE) FROM taps WHERE day IS NOT NULL
  UNION SELECT DISTINCT 'pays', CAST(date_trunc('week', pay_date) AS DATE) FROM pays WHERE pay_date IS NOT NULL
), span AS (SELECT table_name, min(w) AS lo, max(w) AS hi FROM a GROUP BY 1),
cal AS (
  SELECT table_name, CAST(g.generate_series AS DATE) AS week_start
  FROM span, generate_series(span.lo, span.hi, INTERVAL 7 DAY) g
)
SELECT c.table_name, c.week_start FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.table_name = c.table_name AND a.w = c.week_start)
