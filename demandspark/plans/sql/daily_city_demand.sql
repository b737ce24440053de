SELECT city_code, date, sum(rented_bike_count) AS total, count(DISTINCT station_id) AS stations,
  count(*) AS station_hours, bool_or(functioning_day = 'Yes') AS functioning,
  bool_or(holiday = 'Holiday') AS holiday, max(temperature) AS max_temperature,
  min(temperature) AS min_temperature, count(*) FILTER (WHERE rain_binary = 1) AS rain_hours
FROM v GROUP BY city_code, date
