WITH cal AS (SELECT DISTINCT city_code, holiday_date FROM city_holidays),
t AS (
  SELECT v.city_code, v.holiday = 'Holiday' AS flagged, cal.city_code IS NOT NULL AS calendar
  FROM v LEFT JOIN cal ON cal.city_code = v.city_code AND cal.holiday_date = v.date)
SELECT city_code, count(*) AS rows, count(*) FILTER (WHERE flagged) AS flagged,
  count(*) FILTER (WHERE calendar) AS calendar, count(*) FILTER (WHERE flagged <> calendar) AS mismatches
FROM t GROUP BY city_code
