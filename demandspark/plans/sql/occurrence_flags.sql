SELECT reading_id,
  max(CASE WHEN isfinite(rainfall) AND rainfall > 0 THEN 1 ELSE 0 END) AS rain_binary,
  max(CASE WHEN isfinite(snowfall) AND snowfall > 0 THEN 1 ELSE 0 END) AS snow_binary
FROM bike_hours GROUP BY reading_id
