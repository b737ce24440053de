SELECT v.station_id, bool_or(s.station_id IS NOT NULL) AS known, count(*) AS rows,
  CASE WHEN bool_or(s.station_id IS NOT NULL) THEN count(*) FILTER (WHERE v.date < s.opened_on) END AS before_open,
  CASE WHEN bool_or(s.station_id IS NOT NULL)
       THEN count(*) FILTER (WHERE s.closed_on IS NOT NULL AND v.date > s.closed_on) END AS after_close
FROM v LEFT JOIN stations s ON s.station_id = v.station_id
GROUP BY v.station_id
