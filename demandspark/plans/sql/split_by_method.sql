SELECT station_id, date, hour, sample FROM sp
