WITH d AS (SELECT DISTINCT ON (reading_id) * FROM bike_hours),
long AS (
  SELECT 'dew_point_temp' AS feature, CASE WHEN isfinite(dew_point_temp) THEN dew_point_temp END AS x FROM d
  UNION ALL SELECT 'temperature', CASE WHEN isfinite(temperature) THEN temperature END FROM d
  UNION ALL SELECT 'humidity', CAST(humidity AS DOUBLE) FROM d
  UNION ALL SELECT 'wind_speed', CASE WHEN isfinite(wind_speed) THEN wind_speed END FROM d
  UNION ALL SELECT 'visibility', CAST(visibility AS DOUBLE) FROM d
  UNION ALL SELECT 'solar_radiation', CASE WHEN isfinite(solar_radiation) THEN solar_radiation END FROM d)
SELECT feature, median(x) AS median, count(*) FILTER (WHERE x IS NULL) AS n_missing, count(x) AS n_present
FROM long GROUP BY feature HAVING count(x) > 0
