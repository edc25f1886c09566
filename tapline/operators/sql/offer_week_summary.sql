-- Per offer text and week: volumes, reached users, spend and tap rate.
WITH a AS (
  SELECT 'prints' AS t, day AS d, user_id, event_data.value_prop AS value_prop, NULL::DOUBLE AS total FROM prints
  UNION ALL SELECT 'taps', day, user_id, event_data.value_prop, NULL FROM taps
  UNION ALL SELECT 'pays', pay_date, user_id, value_prop, total FROM pays
)
SELECT value_prop, CAST(date_trunc('week', d) AS DATE) AS week_start,
       count(*) FILTER (WHERE t = 'prints') AS prints,
       count(*) FILTER (WHERE t = 'taps') AS taps,
       count(*) FILTER (WHERE t = 'pays') AS pays,
       count(DISTINCT user_id) FILTER (WHERE t = 'prints') AS users,
       CAST(coalesce(sum(CAST(total AS DECIMAL(20, 2))), 0) AS DECIMAL(38, 2)) AS amount,
       CASE WHEN count(*) FILTER (WHERE t = 'prints') > 0
            THEN (count(*) FILTER (WHERE t = 'taps'))::DOUBLE / (count(*) FILTER (WHERE t = 'prints')) END AS tap_rate
FROM a WHERE d IS NOT NULL GROUP BY 1, 2
