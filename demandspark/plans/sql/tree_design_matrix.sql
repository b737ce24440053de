SELECT station_id, date, hour, sample, rented_bike_count AS label,
  dew_point_temp, temperature, CAST(humidity AS DOUBLE) AS humidity, wind_speed, CAST(visibility AS DOUBLE) AS visibility,
  solar_radiation, CAST(rain_binary AS DOUBLE) AS rain_binary, CAST(snow_binary AS DOUBLE) AS snow_binary,
  sin(2 * pi() * hour / 24.0) AS hour_sin, cos(2 * pi() * hour / 24.0) AS hour_cos,
  sin(2 * pi() * month / 12.0) AS month_sin, cos(2 * pi() * month / 12.0) AS month_cos,
  sin(2 * pi() * day_of_week / 7.0) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7.0) AS day_of_week_cos,
  CASE WHEN holiday = 'No Holiday' THEN 1.0 ELSE 0.0 END AS holiday_no_holiday
FROM sp
