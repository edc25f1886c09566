-- Null and empty-text counts per table and column, nested fields included.
SELECT 'prints' AS table_name, c.column_name, c.rows, c.nulls, c.empty_text FROM (
  SELECT unnest([
    {'column_name': 'day', 'rows': count(*), 'nulls': count(*) FILTER (WHERE day IS NULL), 'empty_text': 0},
    {'column_name': 'event_data', 'rows': count(*), 'nulls': count(*) FILTER (WHERE event_data IS NULL), 'empty_text': 0},
    {'column_name': 'event_data.position', 'rows': count(*), 'nulls': count(*) FILTER (WHERE event_data.position IS NULL), 'empty_text': 0},
    {'column_name': 'event_data.value_prop', 'rows': count(*), 'nulls': count(*) FILTER (WHERE event_data.value_prop IS NULL), 'empty_text': count(*) FILTER (WHERE event_data.value_prop = '')},
    {'column_name': 'user_id', 'rows': count(*), 'nulls': count(*) FILTER (WHERE user_id IS NULL), 'empty_text': 0}
  ], recursive := true) FROM prints) c
UNION ALL
SELECT 'taps', c.column_name, c.rows, c.nulls, c.empty_text FROM (
  SELECT unnest([
    {'column_name': 'day', 'rows': count(*), 'nulls': count(*) FILTER (WHERE day IS NULL), 'empty_text': 0},
    {'column_name': 'event_data', 'rows': count(*), 'nulls': count(*) FILTER (WHERE event_data IS NULL), 'empty_text': 0},
    {'column_name': 'event_data.position', 'rows': count(*), 'nulls': count(*) FILTER (WHERE event_data.position IS NULL), 'empty_text': 0},
    {'column_name': 'event_data.value_prop', 'rows': count(*), 'nulls': count(*) FILTER (WHERE event_data.value_prop IS NULL), 'empty_text': count(*) FILTER (WHERE event_data.value_prop = '')},
    {'column_name': 'user_id', 'rows': count(*), 'nulls': count(*) FILTER (WHERE user_id IS NULL), 'empty_text': 0}
  ], recursive := true) FROM taps) c
UNION ALL
SELECT 'pays', c.column_name, c.rows, c.nulls, c.empty_text FROM (
  SELECT unnest([
    {'column_name': 'pay_date', 'rows': count(*), 'nulls': count(*) FILTER (WHERE pay_date IS NULL), 'empty_text': 0},
    {'column_name': 'total', 'rows': count(*), 'nulls': count(*) FILTER (WHERE total IS NULL), 'empty_text': 0},
    {'column_name': 'user_id', 'rows': count(*), 'nulls': count(*) FILTER (WHERE user_id IS NULL), 'empty_text': 0},
    {'column_name': 'value_prop', 'rows': count(*), 'nulls': count(*) FILTER (WHERE value_prop IS NULL), 'empty_text': count(*) FILTER (WHERE value_prop = '')}
  ], recursive := true) FROM pays) c
