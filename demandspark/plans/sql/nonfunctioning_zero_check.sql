SELECT city_code,
  count(*) FILTER (WHERE functioning_day = 'No') AS nonfunctioning_rows,
  count(*) FILTER (WHERE functioning_day = 'No' AND rented_bike_count > 0) AS nonzero_nonfunctioning,
  count(DISTINCT CASE WHEN functioning_day = 'No' THEN date END) AS nonfunctioning_days,
  CAST(count(*) FILTER (WHERE functioning_day = 'Yes' AND rented_bike_count = 0) AS DOUBLE)
    / nullif(count(*) FILTER (WHERE functioning_day = 'Yes'), 0) AS zero_share_functioning
FROM v GROUP BY city_code
