-- Twenty heaviest users per table and their share of all rows.
WITH a AS (
  SELECT 'prints' AS table_name, user_id FROM prints UNION ALL SELECT 'taps', user_id FROM taps
  UNION ALL SELECT 'pays', user_id FROM pays
), tot AS (SELECT table_name, count(*) AS n FROM a GROUP BY 1),
u AS (SELECT table_name, user_id, count(*) AS rows FROM a WHERE user_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY rows DESC, user_id) AS rank FROM u)
SELECT r.table_name, CAST(rank AS INTEGER) AS rank, user_id, rows, rows::DOUBLE / tot.n AS share
FROM r JOIN tot USING (table_name) WHERE rank <= 20
