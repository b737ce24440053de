WITH d AS (SELECT DISTINCT ON (reading_id) * FROM ruled WHERE rule IS NULL),
k AS (SELECT station_id, d, h, count(*) AS readings, count(DISTINCT cnt) AS vals,
  abs(arg_max(cnt, (ingested_at, reading_id)) - arg_min(cnt, (ingested_at, reading_id))) AS change
  FROM d GROUP BY station_id, d, h)
SELECT station_id, count(*) AS keys, count(*) FILTER (WHERE readings > 1) AS corrected_keys,
  count(*) FILTER (WHERE vals > 1) AS changed_keys, coalesce(max(change), 0) AS max_abs_change
FROM k GROUP BY station_id
