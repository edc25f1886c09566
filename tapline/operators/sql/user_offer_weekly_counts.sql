-- Per user, offer and week: volumes and exact spend.
WITH a AS (
  SELECT 'prints' AS t, day AS d, user_id, event_data.value_prop AS v, NULL::DOUBLE AS total FROM prints
  UNION ALL SELECT 'taps', day, user_id, event_data.value_prop, NULL FROM taps
  UNION ALL SELECT 'pays', pay_date, user_id, value_prop, total FROM pays
)
SELECT user_id, v AS value_prop, CAST(date_trunc('week', d) AS DATE) AS week_start,
       count(*) FILTER (WHERE t = 'prints') AS prints, count(*) FILTER (WHERE t = 'taps') AS taps,
       count(*) FILTER (WHERE t = 'pays') AS pays,
       CAST(coalesce(sum(CAST(total AS DECIMAL(28, 6))), 0) AS DECIMAL(38, 6)) AS amount
FROM a WHERE user_id IS NOT NULL AND v IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2, 3
