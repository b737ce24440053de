WITH d AS (SELECT DISTINCT ON (reading_id) * FROM ruled WHERE rule IS NULL),
l AS (SELECT city_code,
  (epoch_us(ingested_at) - ((date_diff('day', DATE '1970-01-01', d) * 24 + h + 1) * 3600) * 1000000) / 3.6e9 AS lateness
  FROM d)
SELECT city_code, count(*) AS readings, count(*) FILTER (WHERE lateness > 24) AS late_1d,
  count(*) FILTER (WHERE lateness > 24) / count(*) AS share_late_1d, max(lateness) AS max_lateness_hours
FROM l GROUP BY city_code
