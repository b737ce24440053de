WITH long AS (
  UNPIVOT (SELECT CAST(rented_bike_count AS DOUBLE) AS rented_bike_count, CAST(hour AS DOUBLE) AS hour,
             temperature, CAST(humidity AS DOUBLE) AS humidity, wind_speed,
             CAST(visibility AS DOUBLE) AS visibility, dew_point_temp, solar_radiation, rainfall, snowfall,
             CAST(month AS DOUBLE) AS month, CAST(day_of_week AS DOUBLE) AS day_of_week,
             CAST(rain_binary AS DOUBLE) AS rain_binary, CAST(snow_binary AS DOUBLE) AS snow_binary FROM v)
  ON COLUMNS(*) INTO NAME "column" VALUE value)
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
  max(value) AS max
FROM long GROUP BY "column"
