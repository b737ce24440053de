WITH cols AS (SELECT * FROM (VALUES ('rented_bike_count', 1), ('hour', 2), ('temperature', 3), ('humidity', 4),
  ('wind_speed', 5), ('visibility', 6), ('dew_point_temp', 7), ('solar_radiation', 8), ('rainfall', 9),
  ('snowfall', 10), ('month', 11), ('day_of_week', 12), ('rain_binary', 13), ('snow_binary', 14)) t(name, pos)),
r AS (SELECT row_number() OVER () AS rid, CAST(rented_bike_count AS DOUBLE) AS rented_bike_count,
  CAST(hour AS DOUBLE) AS hour, temperature, CAST(humidity AS DOUBLE) AS humidity, wind_speed,
  CAST(visibility AS DOUBLE) AS visibility, dew_point_temp, solar_radiation, rainfall, snowfall,
  CAST(month AS DOUBLE) AS month, CAST(day_of_week AS DOUBLE) AS day_of_week,
  CAST(rain_binary AS DOUBLE) AS rain_binary, CAST(snow_binary AS DOUBLE) AS snow_binary FROM v),
long AS (UNPIVOT r ON COLUMNS(* EXCLUDE (rid)) INTO NAME name VALUE x),
pairs AS (
  SELECT a.name AS a, b.name AS b, CASE WHEN var_pop(a.x) > 0 AND var_pop(b.x) > 0
    THEN CASE WHEN a.name = b.name THEN 1.0 ELSE corr(a.x, b.x) END END AS corr
  FROM long a JOIN long b ON a.rid = b.rid GROUP BY a.name, b.name)
SELECT p.a, p.b, CAST(ca.pos AS INTEGER) AS a_position, CAST(cb.pos AS INTEGER) AS b_position, p.corr
FROM pairs p JOIN cols ca ON ca.name = p.a JOIN cols cb ON cb.name = p.b
