WITH n AS (SELECT count(*) AS total,
  count(*) FILTER (WHERE rain_binary = 0) AS r0, count(*) FILTER (WHERE rain_binary = 1) AS r1,
  count(*) FILTER (WHERE snow_binary = 0) AS s0, count(*) FILTER (WHERE snow_binary = 1) AS s1 FROM v)
SELECT * FROM (
  SELECT 'rainfall' AS measure, 'No Rainfall' AS label, r0 AS count, r0 / total AS proportion FROM n
  UNION ALL SELECT 'rainfall', 'Rainfall > 0', r1, r1 / total FROM n
  UNION ALL SELECT 'snowfall', 'No Snowfall', s0, s0 / total FROM n
  UNION ALL SELECT 'snowfall', 'Snowfall > 0', s1, s1 / total FROM n)
