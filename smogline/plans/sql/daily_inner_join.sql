-- Daily air means of the latest air backfill joined to the day rows of each location's latest readable weather run.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) source, location_id, run_stamp, start_date, body
  FROM landed WHERE source IN ('air_history', 'weather_history') AND status = 200 AND body IS NOT NULL
), air_latest AS (
  SELECT * FROM docs d WHERE source = 'air_history'
    AND run_stamp = (SELECT max(run_stamp) FROM docs e WHERE e.source = 'air_history' AND e.location_id = d.location_id)
), air_blocks AS (
  SELECT location_id, from_json(json_extract(body, '$.hourly'),
    '{"time":["VARCHAR"],"pm10":["DOUBLE"],"pm2_5":["DOUBLE"],"carbon_monoxide":["DOUBLE"],"nitrogen_dioxide":["DOUBLE"],"ozone":["DOUBLE"],"sulphur_dioxide":["DOUBLE"],"european_aqi":["DOUBLE"]}') AS h
  FROM air_latest
), hours AS (
  SELECT location_id, unnest(h.time) AS t, unnest(h.pm10) AS pm10, unnest(h.pm2_5) AS pm2_5,
         unnest(h.carbon_monoxide) AS carbon_monoxide, unnest(h.nitrogen_dioxide) AS nitrogen_dioxide,
         unnest(h.ozone) AS ozone, unnest(h.sulphur_dioxide) AS sulphur_dioxide, unnest(h.european_aqi) AS european_aqi
  FROM air_blocks
), air_days AS (
  SELECT location_id, CAST(CAST(t AS TIMESTAMP) AS DATE) AS date,
         avg(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) AS pm10,
         avg(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) AS pm2_5,
         avg(CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END) AS nitrogen_dioxide,
         avg(CASE WHEN isnan(ozone) THEN NULL ELSE ozone END) AS ozone,
         avg(CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END) AS sulphur_dioxide,
         avg(CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END) AS carbon_monoxide,
         avg(CASE WHEN isnan(european_aqi) THEN NULL ELSE european_aqi END) AS european_aqi
  FROM hours WHERE t IS NOT NULL GROUP BY 1, 2
), weather_docs AS (
  SELECT * FROM docs WHERE source = 'weather_history' AND json_valid(body)
), weather_latest AS (
  SELECT * FROM weather_docs d
  WHERE run_stamp = (SELECT max(run_stamp) FROM weather_docs e WHERE e.location_id = d.location_id)
), weather_blocks AS (
  SELECT location_id, from_json(json_extract(body, '$.daily'),
    '{"time":["VARCHAR"],"temperature_2m_max":["DOUBLE"],"temperature_2m_min":["DOUBLE"],"precipitation_sum":["DOUBLE"]}') AS d
  FROM weather_latest
), weather_days AS (
  SELECT location_id, CAST(unnest(d.time) AS DATE) AS date, unnest(d.temperature_2m_max) AS temp_max,
         unnest(d.temperature_2m_min) AS temp_min, unnest(d.precipitation_sum) AS precipitation
  FROM weather_blocks
)
SELECT a.location_id, a.date, a.pm10, a.pm2_5, a.nitrogen_dioxide, a.ozone, a.sulphur_dioxide,
       a.carbon_monoxide, a.european_aqi, w.temp_max, w.temp_min, w.precipitation
FROM air_days a JOIN weather_days w ON a.location_id = w.location_id AND a.date = w.date
