WITH readings AS (
  SELECT station_id, d AS date, CAST(h AS SMALLINT) AS hour, cnt, reading_id, ingested_at,
    coalesce(epoch_us(ingested_at) > epoch_us(CAST(d AS TIMESTAMP)) + (h + 25) * 3600000000, false) AS late
  FROM ruled WHERE rule IS NULL
),
punctual AS (
  SELECT * FROM readings WHERE NOT late
  QUALIFY row_number() OVER (PARTITION BY station_id, date, hour ORDER BY ingested_at DESC, reading_id DESC) = 1
),
late AS (SELECT station_id, date, hour, count(DISTINCT reading_id) AS n FROM readings WHERE late GROUP BY ALL)
SELECT v.city_code, v.date, v.hour, CAST(coalesce(sum(p.cnt), 0) AS BIGINT) AS closed_total,
  CAST(sum(v.rented_bike_count) AS BIGINT) AS final_total,
  CAST(sum(v.rented_bike_count) - coalesce(sum(p.cnt), 0) AS BIGINT) AS change, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS late_readings
FROM v LEFT JOIN punctual p ON v.station_id = p.station_id AND v.date = p.date AND v.hour = p.hour
  LEFT JOIN late l ON v.station_id = l.station_id AND v.date = l.date AND v.hour = l.hour
GROUP BY v.city_code, v.date, v.hour
