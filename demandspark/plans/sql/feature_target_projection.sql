SELECT station_id, date AS key_date, hour, month, day_of_week, dew_point_temp, temperature, humidity, wind_speed,
  visibility, solar_radiation, rain_binary, snow_binary, holiday, rented_bike_count AS label
FROM sp
