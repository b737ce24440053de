WITH e AS (SELECT *, sin(2 * pi() * hour / 24.0) AS hour_sin, cos(2 * pi() * hour / 24.0) AS hour_cos,
  sin(2 * pi() * month / 12.0) AS month_sin, cos(2 * pi() * month / 12.0) AS month_cos,
  sin(2 * pi() * day_of_week / 7.0) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7.0) AS day_of_week_cos FROM tr),
long AS (
  SELECT 'dew_point_temp' AS feature, dew_point_temp AS x FROM e
  UNION ALL SELECT 'temperature', temperature FROM e UNION ALL SELECT 'humidity', humidity FROM e
  UNION ALL SELECT 'wind_speed', wind_speed FROM e UNION ALL SELECT 'visibility', visibility FROM e
  UNION ALL SELECT 'solar_radiation', solar_radiation FROM e
  UNION ALL SELECT 'hour_sin', hour_sin FROM e UNION ALL SELECT 'hour_cos', hour_cos FROM e
  UNION ALL SELECT 'month_sin', month_sin FROM e UNION ALL SELECT 'month_cos', month_cos FROM e
  UNION ALL SELECT 'day_of_week_sin', day_of_week_sin FROM e UNION ALL SELECT 'day_of_week_cos', day_of_week_cos FROM e)
SELECT feature, avg(x) AS mean, CASE WHEN coalesce(stddev_pop(x), 0) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM long GROUP BY feature
