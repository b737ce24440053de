SELECT station_id, date, hour, rented_bike_count, sample FROM sp WHERE sample = 'train'
