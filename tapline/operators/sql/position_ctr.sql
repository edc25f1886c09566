-- Tap rate per slot position and week.
WITH a AS (
  SELECT 'prints' AS t, day, event_data.position AS position FROM prints
  UNION ALL SELECT 'taps', day, event_data.position FROM taps
)
SELECT position, CAST(date_trunc('week', day) AS DATE) AS week_start,
       count(*) FILTER (WHERE t = 'prints') AS prints, count(*) FILTER (WHERE t = 'taps') AS taps,
       CASE WHEN count(*) FILTER (WHERE t = 'prints') > 0
            THEN (count(*) FILTER (WHERE t = 'taps'))::DOUBLE / (count(*) FILTER (WHERE t = 'prints')) END AS tap_rate
FROM a WHERE day IS NOT NULL GROUP BY 1, 2
