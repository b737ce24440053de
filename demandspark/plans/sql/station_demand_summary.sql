WITH per AS (
  SELECT station_id, count(*) AS hours, sum(rented_bike_count) AS total,
    avg(rented_bike_count) AS mean_count,
    CAST(count(*) FILTER (WHERE functioning_day = 'Yes' AND rented_bike_count = 0) AS DOUBLE)
      / nullif(count(*) FILTER (WHERE functioning_day = 'Yes'), 0) AS zero_share
  FROM v GROUP BY station_id)
SELECT s.station_id, regexp_replace(trim(s.station_name, (SELECT chars FROM ws)), '  +', ' ', 'g') AS station_name,
  s.city_code, coalesce(per.hours, 0) AS hours, coalesce(per.total, 0) AS total, per.mean_count, per.zero_share
FROM stations s LEFT JOIN per ON per.station_id = s.station_id
