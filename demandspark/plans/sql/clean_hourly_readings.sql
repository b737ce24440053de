SELECT * FROM v
