SELECT * EXCLUDE (bucket) FROM sp
