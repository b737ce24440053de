WITH long AS (
  SELECT 'month' AS feature, CAST(month AS VARCHAR) AS level, rented_bike_count FROM v
  UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), rented_bike_count FROM v
  UNION ALL SELECT 'seasons', seasons, rented_bike_count FROM v
  UNION ALL SELECT 'day_of_week', CAST(day_of_week AS VARCHAR), rented_bike_count FROM v
  UNION ALL SELECT 'functioning_day', functioning_day, rented_bike_count FROM v
  UNION ALL SELECT 'holiday', holiday, rented_bike_count FROM v)
SELECT feature, level, avg(rented_bike_count) AS mean_target, count(*) AS rows
FROM long GROUP BY feature, level
