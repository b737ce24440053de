WITH l AS (
  SELECT 'holiday' AS feature, holiday AS level, NULL::DOUBLE AS k FROM tr
  UNION SELECT 'seasons', seasons, NULL FROM tr
  UNION SELECT 'rain_binary', CAST(rain_binary AS VARCHAR), rain_binary FROM tr
  UNION SELECT 'snow_binary', CAST(snow_binary AS VARCHAR), snow_binary FROM tr),
p AS (SELECT feature, level, CAST(row_number() OVER (PARTITION BY feature ORDER BY k, level) AS INTEGER) AS position
      FROM l WHERE level IS NOT NULL)
SELECT feature, level, position, position = 1 AS dropped,
  CASE WHEN position > 1 THEN feature || '_' || level END AS output_column
FROM p
