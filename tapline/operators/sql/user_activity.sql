-- Every row of the load-test account 77000001 across the three tables.
SELECT 'prints' AS dataset, day, event_data.position AS position, event_data.value_prop AS value_prop, user_id, NULL::DOUBLE AS total
FROM prints WHERE user_id = 77000001
UNION ALL SELECT 'taps', day, event_data.position, event_data.value_prop, user_id, NULL FROM taps WHERE user_id = 77000001
UNION ALL SELECT 'pays', pay_date, NULL::BIGINT, value_prop, user_id, total FROM pays WHERE user_id = 77000001
