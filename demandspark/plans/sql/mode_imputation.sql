WITH d AS (SELECT DISTINCT ON (reading_id) * FROM bike_hours),
long AS (
  SELECT 'seasons' AS feature, trim(seasons, (SELECT chars FROM ws)) AS value FROM d
  UNION ALL SELECT 'holiday', trim(holiday, (SELECT chars FROM ws)) FROM d
  UNION ALL SELECT 'functioning_day', trim(functioning_day, (SELECT chars FROM ws)) FROM d),
c AS (SELECT feature, value, count(*) AS n FROM long GROUP BY feature, value),
best AS (SELECT feature, value AS mode, n AS freq FROM c WHERE value IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) = 1)
SELECT b.feature, b.mode, b.freq, coalesce(m.n, 0) AS n_missing
FROM best b LEFT JOIN (SELECT feature, n FROM c WHERE value IS NULL) m ON m.feature = b.feature
