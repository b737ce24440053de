SELECT hour, count(*) AS rows, avg(rented_bike_count) AS mean_actual, avg(prediction) AS mean_pred,
  avg(rented_bike_count - prediction) AS mean_residual
FROM vb GROUP BY hour
