-- Values outside the default ranges per table and checked column.
SELECT 'prints' AS table_name, 'day' AS column_name, count(*) AS rows, count(*) FILTER (WHERE day IS NULL) AS nulls,
       count(*) FILTER (WHERE day < DATE '2025-01-01' OR day > DATE '2025-12-31') AS out_of_range FROM prints
UNION ALL SELECT 'prints', 'position', count(*), count(*) FILTER (WHERE event_data.position IS NULL),
       count(*) FILTER (WHERE event_data.position < 0 OR event_data.position > 50) FROM prints
UNION ALL SELECT 'taps', 'day', count(*), count(*) FILTER (WHERE day IS NULL),
       count(*) FILTER (WHERE day < DATE '2025-01-01' OR day > DATE '2025-12-31') FROM taps
UNION ALL SELECT 'taps', 'position', count(*), count(*) FILTER (WHERE event_data.position IS NULL),
       count(*) FILTER (WHERE event_data.position < 0 OR event_data.position > 50) FROM taps
UNION ALL SELECT 'pays', 'pay_date', count(*), count(*) FILTER (WHERE pay_date IS NULL),
       count(*) FILTER (WHERE pay_date < DATE '2025-01-01' OR pay_date > DATE '2025-12-31') FROM pays
UNION ALL SELECT 'pays', 'total', count(*), count(*) FILTER (WHERE total IS NULL),
       count(*) FILTER (WHERE isnan(total) OR total < -50000 OR total > 50000) FROM pays
