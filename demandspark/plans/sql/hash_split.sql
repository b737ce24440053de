SELECT station_id, date, hour, bucket, sample FROM sp
