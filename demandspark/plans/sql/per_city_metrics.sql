WITH d AS (SELECT city_code, CAST(rented_bike_count AS DOUBLE) AS y, prediction AS mu FROM vb)
SELECT city_code, count(*) AS rows, avg(4 * (sqrt(y) - sqrt(mu)) ^ 2 / sqrt(mu)) AS tweedie_deviance,
  sqrt(avg((y - mu) ^ 2)) AS rmse, avg(abs(y - mu)) AS mae,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - mu) ^ 2) / (var_pop(y) * count(*))
       WHEN sum((y - mu) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM d GROUP BY city_code
