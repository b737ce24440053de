WITH lv AS (SELECT DISTINCT holiday AS level FROM va WHERE holiday IS NOT NULL ORDER BY level LIMIT 20),
f AS (SELECT lv.level, greatest(0.1, coalesce(a.m, b.m, c.m)) AS pred
      FROM va CROSS JOIN lv
      LEFT JOIN mb_hmh a ON a.hour = va.hour AND a.month = va.month AND a.holiday = lv.level
      LEFT JOIN mb_h b ON b.hour = va.hour CROSS JOIN mb_all c),
m AS (SELECT level, avg(pred) AS mean_pred FROM f GROUP BY level)
SELECT level, mean_pred, CAST(row_number() OVER (ORDER BY mean_pred DESC, level) AS INTEGER) AS rank FROM m
