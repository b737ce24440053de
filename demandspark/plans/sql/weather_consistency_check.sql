WITH h AS (
  SELECT city_code, date, hour, count(DISTINCT station_id) AS st,
    count(DISTINCT (temperature, humidity, wind_speed, visibility, dew_point_temp, solar_radiation,
                    rainfall, snowfall)) AS tuples
  FROM v GROUP BY city_code, date, hour)
SELECT city_code, count(*) AS city_hours, count(*) FILTER (WHERE st >= 2) AS shared_hours,
  count(*) FILTER (WHERE tuples > 1) AS inconsistent_hours
FROM h GROUP BY city_code
