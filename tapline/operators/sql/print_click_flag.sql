-- Newest-week impressions and whether that very impression was tapped.
SELECT p.day, p.event_data.position AS position, p.event_data.value_prop AS value_prop, p.user_id,
       EXISTS (SELECT 1 FROM taps t WHERE t.day = p.day AND t.user_id = p.user_id
               AND t.event_data.position = p.event_data.position
               AND t.event_data.value_prop = p.event_data.value_prop) AS clicked
FROM prints p
WHERE CAST(date_trunc('week', p.day) AS DATE) = (SELECT max(CAST(date_trunc('week', day) AS DATE)) FROM prints)
