WITH hg AS (SELECT DISTINCT CAST(hour AS DOUBLE) AS x FROM va),
tstat AS (SELECT min(temperature) AS lo, max(temperature) AS hi, count(DISTINCT temperature) AS nd FROM va),
tg AS (
  SELECT DISTINCT temperature AS x FROM va WHERE (SELECT nd FROM tstat) <= 101
  UNION ALL
  SELECT CASE WHEN i = 100 THEN hi ELSE lo + i * ((hi - lo) / 100.0) END FROM tstat, range(101) t(i)
  WHERE nd > 101),
hp AS (SELECT hg.x, greatest(0.1, coalesce(a.m, b.m, c.m)) AS pred FROM va CROSS JOIN hg
  LEFT JOIN mb_hmh a ON a.hour = hg.x AND a.month = va.month AND a.holiday = va.holiday
  LEFT JOIN mb_h b ON b.hour = hg.x CROSS JOIN mb_all c),
tp AS (SELECT tg.x, vb.prediction AS pred FROM vb CROSS JOIN tg)
SELECT 'hour' AS feature, x, avg(pred) AS mean_pred FROM hp GROUP BY x
UNION ALL
SELECT 'temperature', x, avg(pred) FROM tp GROUP BY x
