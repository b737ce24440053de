SELECT hour, coalesce(hour BETWEEN 0 AND 23, false) AS valid, count(*) AS rows
FROM bike_hours GROUP BY hour
