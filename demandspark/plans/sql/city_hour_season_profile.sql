SELECT v.city_code, c.city_name, v.seasons, v.hour, count(DISTINCT v.station_id) AS stations,
  count(*) AS rows, avg(v.rented_bike_count) AS mean_count
FROM v LEFT JOIN cities c ON c.city_code = v.city_code
WHERE v.functioning_day = 'Yes'
GROUP BY v.city_code, c.city_name, v.seasons, v.hour
