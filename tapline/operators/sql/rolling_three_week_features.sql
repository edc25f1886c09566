-- Newest-week impressions with activity of the 21 days before each one.
WITH latest AS (
  SELECT day, event_data.position AS position, event_data.value_prop AS value_prop, user_id FROM prints
  WHERE CAST(date_trunc('week', day) AS DATE) = (SELECT max(CAST(date_trunc('week', day) AS DATE)) FROM prints)
), a AS (
  SELECT 'prints' AS t, day AS d, user_id, event_data.value_prop AS v, NULL::DOUBLE AS total FROM prints
  UNION ALL SELECT 'taps', day, user_id, event_data.value_prop, NULL FROM taps
  UNION ALL SELECT 'pays', pay_date, user_id, value_prop, total FROM pays
), k AS (SELECT DISTINCT day, user_id, value_prop FROM latest),
f AS (
  SELECT k.day, k.user_id, k.value_prop,
         count(*) FILTER (WHERE a.t = 'prints') AS v, count(*) FILTER (WHERE a.t = 'taps') AS tp,
         count(*) FILTER (WHERE a.t = 'pays') AS p, sum(CAST(a.total AS DECIMAL(28, 6))) AS amt
  FROM k JOIN a ON a.user_id = k.user_id AND a.v = k.value_prop
    AND a.d BETWEEN k.day - 21 AND k.day - 1
  GROUP BY 1, 2, 3
)
SELECT l.day, l.position, l.value_prop, l.user_id, coalesce(f.v, 0) AS views_21d,
       coalesce(f.tp, 0) AS taps_21d, coalesce(f.p, 0) AS payments_21d,
       CAST(trunc(coalesce(f.amt, 0)) AS BIGINT) AS total_21d
FROM latest l LEFT JOIN f ON f.day = l.day AND f.user_id = l.user_id AND f.value_prop = l.value_prop
