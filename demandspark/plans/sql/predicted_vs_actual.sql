WITH r AS (SELECT least(min(rented_bike_count), min(prediction)) AS lo,
                  greatest(max(rented_bike_count), max(prediction)) AS hi FROM vb),
b AS (SELECT lo, hi, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS blo,
             (CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END - CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END) / 20.0 AS w FROM r),
n AS (SELECT *, floor((rented_bike_count - blo) / w) + 1 AS a, floor((prediction - blo) / w) + 1 AS p FROM vb, b)
SELECT CAST(least(greatest(CASE WHEN rented_bike_count < blo + (a - 1) * w THEN a - 1
                                WHEN rented_bike_count >= blo + a * w THEN a + 1 ELSE a END, 1), 20) AS INTEGER) AS actual_bin,
  CAST(least(greatest(CASE WHEN prediction < blo + (p - 1) * w THEN p - 1
                           WHEN prediction >= blo + p * w THEN p + 1 ELSE p END, 1), 20) AS INTEGER) AS predicted_bin,
  count(*) AS rows, CAST(any_value(lo) AS DOUBLE) AS lo, CAST(any_value(hi) AS DOUBLE) AS hi
FROM n GROUP BY 1, 2
