SELECT station_id, date, hour,
  sin(2 * pi() * hour / 24.0) AS hour_sin, cos(2 * pi() * hour / 24.0) AS hour_cos,
  sin(2 * pi() * month / 12.0) AS month_sin, cos(2 * pi() * month / 12.0) AS month_cos,
  sin(2 * pi() * day_of_week / 7.0) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7.0) AS day_of_week_cos
FROM v
