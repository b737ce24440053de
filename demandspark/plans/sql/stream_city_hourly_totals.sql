SELECT city_code, date, hour, sum(rented_bike_count) AS total, count(DISTINCT station_id) AS stations,
  count(DISTINCT CASE WHEN functioning_day = 'Yes' THEN station_id END) AS functioning_stations
FROM v GROUP BY city_code, date, hour
