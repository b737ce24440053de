ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160)
      || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
      || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
      || chr(8239) || chr(8287) || chr(12288) AS chars
),
typed AS (
  SELECT r.reading_id, r.station_id, r.city_code,
    CASE WHEN regexp_matches(trim(r.date, ws.chars), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
         THEN CAST(try_strptime(trim(r.date, ws.chars), '%d/%m/%Y') AS DATE) END AS d,
    r.hour AS h,
    r.rented_bike_count AS cnt,
    CASE WHEN isfinite(r.temperature) THEN r.temperature END AS temperature,
    r.humidity,
    CASE WHEN isfinite(r.wind_speed) THEN r.wind_speed END AS wind_speed,
    r.visibility,
    CASE WHEN isfinite(r.dew_point_temp) THEN r.dew_point_temp END AS dew_point_temp,
    CASE WHEN isfinite(r.solar_radiation) THEN r.solar_radiation END AS solar_radiation,
    CASE WHEN isfinite(r.rainfall) THEN r.rainfall END AS rainfall,
    CASE WHEN isfinite(r.snowfall) THEN r.snowfall END AS snowfall,
    trim(r.seasons, ws.chars) AS seasons,
    trim(r.holiday, ws.chars) AS holiday,
    trim(r.functioning_day, ws.chars) AS functioning_day,
    r.ingested_at
  FROM bike_hours r, ws
),
ruled AS (
  SELECT *,
    CASE WHEN d IS NULL THEN 'date'
         WHEN h IS NULL OR h < 0 OR h > 23 THEN 'hour'
         WHEN cnt < 0 THEN 'negative_target'
         WHEN cnt IS NULL OR temperature IS NULL OR humidity IS NULL OR wind_speed IS NULL
           OR visibility IS NULL OR dew_point_temp IS NULL OR solar_radiation IS NULL
           OR rainfall IS NULL OR snowfall IS NULL THEN 'missing_value'
    END AS rule
  FROM typed
),
v AS (
  SELECT station_id, city_code, d AS date, CAST(h AS SMALLINT) AS hour,
    cnt AS rented_bike_count, temperature, humidity, wind_speed, visibility, dew_point_temp,
    solar_radiation, rainfall, snowfall, seasons, holiday, functioning_day,
    CAST(month(d) AS TINYINT) AS month, CAST(isodow(d) - 1 AS TINYINT) AS day_of_week,
    CAST(CASE WHEN rainfall > 0 THEN 1 ELSE 0 END AS INTEGER) AS rain_binary,
    CAST(CASE WHEN snowfall > 0 THEN 1 ELSE 0 END AS INTEGER) AS snow_binary,
    reading_id, ingested_at
  FROM ruled
  WHERE rule IS NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, d, h
                             ORDER BY ingested_at DESC, reading_id DESC) = 1
),
hashed AS (
  SELECT *, md5(CAST(station_id AS VARCHAR) || '_' || strftime(date, '%Y-%m-%d') || ' 00:00:00_'
                || CAST(hour AS VARCHAR)) AS hx
  FROM v WHERE functioning_day = 'Yes'
),
sp AS (
  SELECT * EXCLUDE (hx, bucket), CAST(bucket AS INTEGER) AS bucket,
    CASE WHEN bucket < 80 THEN 'train' ELSE 'validation' END AS sample
  FROM (
    SELECT *, ((((((CAST(('0x' || substr(hx, 1, 8)) AS BIGINT) % 100) * 4294967296
              + CAST(('0x' || substr(hx, 9, 8)) AS BIGINT)) % 100) * 4294967296
              + CAST(('0x' || substr(hx, 17, 8)) AS BIGINT)) % 100) * 4294967296
              + CAST(('0x' || substr(hx, 25, 8)) AS BIGINT)) % 100 AS bucket
    FROM hashed)
),
tr AS (SELECT * FROM sp WHERE sample = 'train'),
va AS (SELECT * FROM sp WHERE sample = 'validation'),
mb_hmh AS (SELECT hour, month, holiday, avg(rented_bike_count) AS m FROM tr GROUP BY ALL),
mb_h AS (SELECT hour, avg(rented_bike_count) AS m FROM tr GROUP BY ALL),
mb_all AS (SELECT avg(rented_bike_count) AS m FROM tr),
vb AS (
  SELECT va.*, greatest(0.1, coalesce(a.m, b.m, c.m)) AS prediction
  FROM va
  LEFT JOIN mb_hmh a ON a.hour = va.hour AND a.month = va.month AND a.holiday = va.holiday
  LEFT JOIN mb_h b ON b.hour = va.hour
  CROSS JOIN mb_all c
)
