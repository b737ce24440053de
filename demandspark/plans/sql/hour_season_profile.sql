SELECT hour, seasons, avg(rented_bike_count) AS mean_count, count(*) AS rows
FROM v GROUP BY hour, seasons
