-- Per location, the latest station document with the latest current weather reading within six hours.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) source, location_id, run_stamp, start_date, body
  FROM landed WHERE source IN ('station', 'weather_current') AND status = 200 AND body IS NOT NULL
), latest AS (
  SELECT * FROM docs QUALIFY row_number() OVER (PARTITION BY source, location_id ORDER BY run_stamp DESC, start_date DESC) = 1
), station AS (
  SELECT location_id, json_extract_string(body, '$.data.city.name') AS city, CASE WHEN regexp_matches(json_extract_string(body, '$.data.time.iso'), '(Z|[+-]\d\d(:?\d\d)?)$') THEN CAST(CAST(json_extract_string(body, '$.data.time.iso') AS TIMESTAMPTZ) AS TIMESTAMP) ELSE CAST(json_extract_string(body, '$.data.time.iso') AS TIMESTAMP) END AS ts,
         CAST(trunc(TRY_CAST(json_extract_string(body, '$.data.aqi') AS DOUBLE)) AS BIGINT) AS aqi,
         TRY_CAST(json_extract_string(body, '$.data.iaqi.pm25.v') AS DOUBLE) AS pm25, TRY_CAST(json_extract_string(body, '$.data.iaqi.pm10.v') AS DOUBLE) AS pm10, TRY_CAST(json_extract_string(body, '$.data.iaqi.no2.v') AS DOUBLE) AS no2, TRY_CAST(json_extract_string(body, '$.data.iaqi.o3.v') AS DOUBLE) AS o3, TRY_CAST(json_extract_string(body, '$.data.iaqi.so2.v') AS DOUBLE) AS so2, TRY_CAST(json_extract_string(body, '$.data.iaqi.co.v') AS DOUBLE) AS co
  FROM latest WHERE source = 'station'
), weather AS (
  SELECT location_id,
         CAST(json_extract_string(body, '$.current_weather.time') AS TIMESTAMP) AS wt,
         CAST(json_extract(body, '$.current_weather.temperature') AS DOUBLE) AS temperature,
         CAST(json_extract(body, '$.current_weather.windspeed') AS DOUBLE) AS windspeed,
         CAST(trunc(CAST(json_extract(body, '$.current_weather.winddirection') AS DOUBLE)) AS BIGINT) AS winddirection,
         CAST(trunc(CAST(json_extract(body, '$.current_weather.weathercode') AS DOUBLE)) AS BIGINT) AS weathercode
  FROM latest WHERE source = 'weather_current'
)
SELECT s.location_id, s.city, s.ts AS "timestamp", s.aqi, s.pm25, s.pm10, s.no2, s.o3, s.so2, s.co,
       CASE WHEN abs(epoch_us(w.wt) - epoch_us(s.ts)) <= 21600000000 THEN w.temperature END AS temperature,
       CASE WHEN abs(epoch_us(w.wt) - epoch_us(s.ts)) <= 21600000000 THEN w.windspeed END AS windspeed,
       CASE WHEN abs(epoch_us(w.wt) - epoch_us(s.ts)) <= 21600000000 THEN w.winddirection END AS winddirection,
       CASE WHEN abs(epoch_us(w.wt) - epoch_us(s.ts)) <= 21600000000 THEN w.weathercode END AS weathercode
FROM station s LEFT JOIN weather w ON s.location_id = w.location_id
