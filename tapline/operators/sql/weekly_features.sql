-- Weekly features: newest-week impressions with each table's history counts.
WITH dated AS (
  SELECT 'prints' AS t, day AS d, user_id, event_data.value_prop AS value_prop, NULL::DOUBLE AS total FROM prints
  UNION ALL SELECT 'taps', day, user_id, event_data.value_prop, NULL FROM taps
  UNION ALL SELECT 'pays', pay_date, user_id, value_prop, total FROM pays
), wk AS (
  SELECT DISTINCT t, CAST(date_trunc('week', d) AS DATE) AS w FROM dated
), ranked AS (
  SELECT t, w, row_number() OVER (PARTITION BY t ORDER BY w DESC NULLS LAST) AS r,
         count(*) OVER (PARTITION BY t) AS n FROM wk
), hist AS (
  SELECT t, w FROM ranked WHERE w IS NOT NULL AND (n <= 3 OR r BETWEEN 2 AND 4)
), agg AS (
  SELECT user_id, value_prop,
         count(*) FILTER (WHERE dated.t = 'prints') AS v,
         count(*) FILTER (WHERE dated.t = 'taps') AS tp,
         count(*) FILTER (WHERE dated.t = 'pays') AS p,
         sum(CAST(total AS DECIMAL(28, 6))) FILTER (WHERE dated.t = 'pays') AS amt
  FROM dated JOIN hist ON dated.t = hist.t AND CAST(date_trunc('week', dated.d) AS DATE) = hist.w
  GROUP BY user_id, value_prop
), latest AS (
  SELECT day, event_data.position AS position, event_data.value_prop AS value_prop, user_id
  FROM prints
  WHERE CAST(date_trunc('week', day) AS DATE) = (SELECT max(CAST(date_trunc('week', day) AS DATE)) FROM prints)
)
SELECT l.day, l.position, l.value_prop, l.user_id,
       coalesce(a.v, 0) AS cantidad_vistas, coalesce(a.tp, 0) AS cantidad_taps,
       coalesce(a.tp, 0) > 0 AS hizo_click, coalesce(a.p, 0) AS cantidad_pagos,
       CAST(trunc(coalesce(a.amt, 0)) AS BIGINT) AS total_pagos
FROM latest l LEFT JOIN agg a ON l.user_id = a.user_id AND l.value_prop = a.value_prop
