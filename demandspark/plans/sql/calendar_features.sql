WITH t AS (SELECT trim(date, (SELECT chars FROM ws)) AS date_text, count(*) AS rows FROM bike_hours GROUP BY 1),
p AS (SELECT date_text, CASE WHEN regexp_matches(date_text, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
          THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END AS date, rows FROM t)
SELECT date_text, date, CAST(month(date) AS TINYINT) AS month, CAST(isodow(date) - 1 AS TINYINT) AS day_of_week, rows
FROM p WHERE date IS NOT NULL
