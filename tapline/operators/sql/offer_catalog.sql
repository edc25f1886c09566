-- Every exact offer text with its first and last day and volumes.
WITH a AS (
  SELECT 'prints' AS t, day AS d, event_data.value_prop AS v FROM prints
  UNION ALL SELECT 'taps', day, event_data.value_prop FROM taps
  UNION ALL SELECT 'pays', pay_date, value_prop FROM pays
)
SELECT v AS value_prop, min(d) AS first_day, max(d) AS last_day,
       count(*) FILTER (WHERE t = 'prints') AS prints, count(*) FILTER (WHERE t = 'taps') AS taps,
       count(*) FILTER (WHERE t = 'pays') AS pays, CAST(length(v) AS INTEGER) AS length
FROM a WHERE v IS NOT NULL GROUP BY v
