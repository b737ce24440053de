WITH t AS (SELECT * FROM typed),
c AS (
  SELECT count(*) FILTER (WHERE d IS NULL) AS c1, count(*) FILTER (WHERE h IS NULL OR h < 0 OR h > 23) AS c2,
    count(*) FILTER (WHERE cnt < 0) AS c3,
    count(*) FILTER (WHERE b.rented_bike_count IS NULL) AS c4,
    count(*) FILTER (WHERE b.temperature IS NULL OR NOT isfinite(b.temperature)) AS c5,
    count(*) FILTER (WHERE b.humidity IS NULL) AS c6,
    count(*) FILTER (WHERE b.wind_speed IS NULL OR NOT isfinite(b.wind_speed)) AS c7,
    count(*) FILTER (WHERE b.visibility IS NULL) AS c8,
    count(*) FILTER (WHERE b.dew_point_temp IS NULL OR NOT isfinite(b.dew_point_temp)) AS c9,
    count(*) FILTER (WHERE b.solar_radiation IS NULL OR NOT isfinite(b.solar_radiation)) AS c10,
    count(*) FILTER (WHERE b.rainfall IS NULL OR NOT isfinite(b.rainfall)) AS c11,
    count(*) FILTER (WHERE b.snowfall IS NULL OR NOT isfinite(b.snowfall)) AS c12
  FROM bike_hours b POSITIONAL JOIN t),
r AS (
  SELECT 'date' AS rule, 1 AS rule_order, c1 AS violations FROM c UNION ALL SELECT 'hour', 2, c2 FROM c
  UNION ALL SELECT 'negative_target', 3, c3 FROM c UNION ALL SELECT 'rented_bike_count', 4, c4 FROM c
  UNION ALL SELECT 'temperature', 5, c5 FROM c UNION ALL SELECT 'humidity', 6, c6 FROM c
  UNION ALL SELECT 'wind_speed', 7, c7 FROM c UNION ALL SELECT 'visibility', 8, c8 FROM c
  UNION ALL SELECT 'dew_point_temp', 9, c9 FROM c UNION ALL SELECT 'solar_radiation', 10, c10 FROM c
  UNION ALL SELECT 'rainfall', 11, c11 FROM c UNION ALL SELECT 'snowfall', 12, c12 FROM c)
SELECT rule, CAST(rule_order AS INTEGER) AS rule_order, violations,
  sum(violations) OVER () = 0 AS passed
FROM r
