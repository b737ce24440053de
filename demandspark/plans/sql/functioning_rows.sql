SELECT station_id, date, hour, rented_bike_count FROM v WHERE functioning_day = 'Yes'
