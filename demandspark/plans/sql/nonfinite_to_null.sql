WITH long AS (
  SELECT 'rented_bike_count' AS name, 1 AS pos, CAST(rented_bike_count AS DOUBLE) AS value FROM bike_hours
  UNION ALL SELECT 'temperature', 2, temperature FROM bike_hours
  UNION ALL SELECT 'humidity', 3, CAST(humidity AS DOUBLE) FROM bike_hours
  UNION ALL SELECT 'wind_speed', 4, wind_speed FROM bike_hours
  UNION ALL SELECT 'visibility', 5, CAST(visibility AS DOUBLE) FROM bike_hours
  UNION ALL SELECT 'dew_point_temp', 6, dew_point_temp FROM bike_hours
  UNION ALL SELECT 'solar_radiation', 7, solar_radiation FROM bike_hours
  UNION ALL SELECT 'rainfall', 8, rainfall FROM bike_hours
  UNION ALL SELECT 'snowfall', 9, snowfall FROM bike_hours)
SELECT name AS "column", count(*) FILTER (WHERE isnan(value)) AS nan_count,
  count(*) FILTER (WHERE value = 'inf'::DOUBLE) AS posinf_count,
  count(*) FILTER (WHERE value = '-inf'::DOUBLE) AS neginf_count,
  count(*) FILTER (WHERE value IS NULL) AS null_before,
  count(*) FILTER (WHERE value IS NULL OR NOT isfinite(value)) AS null_after
FROM long GROUP BY name
