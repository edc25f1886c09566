-- Taps per week and those matching no impression on day, slot, user and offer.
SELECT CAST(date_trunc('week', t.day) AS DATE) AS week_start, count(*) AS taps,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM prints p WHERE p.day = t.day AND p.user_id = t.user_id
           AND p.event_data.position = t.event_data.position
           AND p.event_data.value_prop = t.event_data.value_prop)) AS orphans
FROM taps t GROUP BY 1
