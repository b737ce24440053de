WITH s AS (SELECT station_id, date_diff('day', DATE '1970-01-01', date) * 24 + hour AS slot FROM v),
g AS (SELECT station_id, slot, slot - lag(slot) OVER (PARTITION BY station_id ORDER BY slot) - 1 AS gap FROM s)
SELECT station_id, CAST(TIMESTAMP '1970-01-01 00:00:00' + to_hours(min(slot)) AS TIMESTAMP) AS first_slot,
  CAST(TIMESTAMP '1970-01-01 00:00:00' + to_hours(max(slot)) AS TIMESTAMP) AS last_slot,
  max(slot) - min(slot) + 1 AS expected, count(*) AS present, max(slot) - min(slot) + 1 - count(*) AS missing,
  coalesce(max(gap), 0) AS longest_gap
FROM g GROUP BY station_id
