WITH long AS (
  SELECT 'city_code' AS "column", city_code AS value FROM v
  UNION ALL SELECT 'seasons', seasons FROM v
  UNION ALL SELECT 'holiday', holiday FROM v
  UNION ALL SELECT 'functioning_day', functioning_day FROM v),
f AS (SELECT "column", value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY "column", value),
top AS (SELECT "column", value AS top, n AS freq FROM f
        QUALIFY row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) = 1)
SELECT f."column", sum(f.n) AS count, count(*) AS unique, top.top, top.freq
FROM f JOIN top ON top."column" = f."column" GROUP BY f."column", top.top, top.freq
