-- Exact repeats per typed table (every column equal, null equal to null).
WITH c AS (
  SELECT 'prints' AS table_name, count(*) AS n FROM prints GROUP BY day, event_data, user_id
  UNION ALL SELECT 'taps', count(*) FROM taps GROUP BY day, event_data, user_id
  UNION ALL SELECT 'pays', count(*) FROM pays GROUP BY pay_date, total, user_id, value_prop
)
SELECT table_name, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeats, max(n) AS max_copies
FROM c GROUP BY 1
