-- Offer texts sharing a trimmed, lower-cased form with another text.
WITH a AS (
  SELECT event_data.value_prop AS v FROM prints UNION ALL SELECT event_data.value_prop FROM taps
  UNION ALL SELECT value_prop FROM pays
), t AS (
  SELECT v AS value_prop, count(*) AS rows,
         lower(regexp_replace(v, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}\x{0b}]+$', '', 'g')) AS normal_form
  FROM a WHERE v IS NOT NULL GROUP BY v
)
SELECT normal_form, value_prop, rows FROM t
WHERE normal_form IN (SELECT normal_form FROM t GROUP BY 1 HAVING count(*) >= 2)
