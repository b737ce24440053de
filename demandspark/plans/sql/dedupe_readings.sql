WITH k AS (SELECT *, trim(date, (SELECT chars FROM ws)) AS dk FROM bike_hours)
SELECT reading_id, station_id, date, hour, rented_bike_count, ingested_at,
  count(DISTINCT reading_id) OVER (PARTITION BY station_id, dk, hour) AS versions
FROM k
QUALIFY row_number() OVER (PARTITION BY station_id, dk, hour ORDER BY ingested_at DESC, reading_id DESC) = 1
