WITH e AS (SELECT *, sin(2 * pi() * hour / 24.0) AS hour_sin, cos(2 * pi() * hour / 24.0) AS hour_cos,
  sin(2 * pi() * month / 12.0) AS month_sin, cos(2 * pi() * month / 12.0) AS month_cos,
  sin(2 * pi() * day_of_week / 7.0) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7.0) AS day_of_week_cos FROM sp),
s AS (SELECT
  avg(dew_point_temp) AS m1, coalesce(nullif(stddev_pop(dew_point_temp), 0), 1) AS s1,
  avg(temperature) AS m2, coalesce(nullif(stddev_pop(temperature), 0), 1) AS s2,
  avg(humidity) AS m3, coalesce(nullif(stddev_pop(humidity), 0), 1) AS s3,
  avg(wind_speed) AS m4, coalesce(nullif(stddev_pop(wind_speed), 0), 1) AS s4,
  avg(visibility) AS m5, coalesce(nullif(stddev_pop(visibility), 0), 1) AS s5,
  avg(solar_radiation) AS m6, coalesce(nullif(stddev_pop(solar_radiation), 0), 1) AS s6,
  avg(hour_sin) AS m7, coalesce(nullif(stddev_pop(hour_sin), 0), 1) AS s7,
  avg(hour_cos) AS m8, coalesce(nullif(stddev_pop(hour_cos), 0), 1) AS s8,
  avg(month_sin) AS m9, coalesce(nullif(stddev_pop(month_sin), 0), 1) AS s9,
  avg(month_cos) AS m10, coalesce(nullif(stddev_pop(month_cos), 0), 1) AS s10,
  avg(day_of_week_sin) AS m11, coalesce(nullif(stddev_pop(day_of_week_sin), 0), 1) AS s11,
  avg(day_of_week_cos) AS m12, coalesce(nullif(stddev_pop(day_of_week_cos), 0), 1) AS s12
  FROM e WHERE sample = 'train')
SELECT station_id, date, hour, sample, rented_bike_count AS label,
  (dew_point_temp - m1) / s1 AS dew_point_temp, (temperature - m2) / s2 AS temperature,
  (humidity - m3) / s3 AS humidity, (wind_speed - m4) / s4 AS wind_speed, (visibility - m5) / s5 AS visibility,
  (solar_radiation - m6) / s6 AS solar_radiation, (hour_sin - m7) / s7 AS hour_sin, (hour_cos - m8) / s8 AS hour_cos,
  (month_sin - m9) / s9 AS month_sin, (month_cos - m10) / s10 AS month_cos,
  (day_of_week_sin - m11) / s11 AS day_of_week_sin, (day_of_week_cos - m12) / s12 AS day_of_week_cos,
  CASE WHEN rain_binary = 1 THEN 1.0 ELSE 0.0 END AS rain_binary_1,
  CASE WHEN snow_binary = 1 THEN 1.0 ELSE 0.0 END AS snow_binary_1,
  CASE WHEN holiday = 'No Holiday' THEN 1.0 ELSE 0.0 END AS holiday_no_holiday
FROM e, s
