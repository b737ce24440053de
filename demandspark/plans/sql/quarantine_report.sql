WITH c AS (SELECT city_code, rule, count(*) AS rows, count(DISTINCT reading_id) AS distinct_readings
           FROM ruled GROUP BY city_code, rule)
SELECT city_code, rule, rows, distinct_readings, rows / sum(rows) OVER (PARTITION BY city_code) AS share
FROM c QUALIFY rule IS NOT NULL
