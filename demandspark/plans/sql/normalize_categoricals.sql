WITH long AS (
  SELECT 'seasons' AS "column", seasons AS raw_value FROM bike_hours
  UNION ALL SELECT 'holiday', holiday FROM bike_hours
  UNION ALL SELECT 'functioning_day', functioning_day FROM bike_hours)
SELECT "column", raw_value, trim(raw_value, (SELECT chars FROM ws)) AS clean_value, count(*) AS rows
FROM long GROUP BY "column", raw_value
