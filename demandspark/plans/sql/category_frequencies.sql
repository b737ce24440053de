WITH n AS (SELECT count(*) AS total FROM v),
seasons_levels AS (SELECT * FROM (VALUES ('Winter', 1), ('Spring', 2), ('Summer', 3), ('Autumn', 4)) t(level, position)),
season_counts AS (SELECT seasons AS level, count(*) AS rows FROM v GROUP BY seasons),
free AS (
  SELECT 'holiday' AS "column", holiday AS level, count(*) AS rows FROM v WHERE holiday IS NOT NULL GROUP BY holiday
  UNION ALL
  SELECT 'functioning_day', functioning_day, count(*) FROM v WHERE functioning_day IS NOT NULL GROUP BY functioning_day)
SELECT 'seasons' AS "column", l.level, l.position, coalesce(c.rows, 0) AS rows,
  coalesce(c.rows, 0) / (SELECT total FROM n) AS share
FROM seasons_levels l LEFT JOIN season_counts c ON c.level = l.level
UNION ALL
SELECT "column", level, CAST(row_number() OVER (PARTITION BY "column" ORDER BY level) AS INTEGER), rows,
  rows / (SELECT total FROM n)
FROM free
