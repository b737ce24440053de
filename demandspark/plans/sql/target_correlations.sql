WITH r AS (SELECT CAST(rented_bike_count AS DOUBLE) AS y, CAST(rented_bike_count AS DOUBLE) AS rented_bike_count,
  CAST(hour AS DOUBLE) AS hour, temperature, CAST(humidity AS DOUBLE) AS humidity, wind_speed,
  CAST(visibility AS DOUBLE) AS visibility, dew_point_temp, solar_radiation, rainfall, snowfall,
  CAST(month AS DOUBLE) AS month, CAST(day_of_week AS DOUBLE) AS day_of_week,
  CAST(rain_binary AS DOUBLE) AS rain_binary, CAST(snow_binary AS DOUBLE) AS snow_binary FROM v),
long AS (UNPIVOT r ON COLUMNS(* EXCLUDE (y)) INTO NAME "column" VALUE x),
c AS (SELECT "column", CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0
        THEN CASE WHEN "column" = 'rented_bike_count' THEN 1.0 ELSE corr(y, x) END END AS corr
      FROM long GROUP BY "column")
SELECT "column", corr, CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, "column") AS INTEGER) AS rank FROM c
