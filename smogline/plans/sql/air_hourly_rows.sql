-- Hourly rows of the latest air backfill run per location.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, start_date, body
  FROM landed WHERE source = 'air_history' AND status = 200 AND body IS NOT NULL
), latest AS (
  SELECT * FROM docs d WHERE run_stamp = (SELECT max(run_stamp) FROM docs e WHERE e.location_id = d.location_id)
), blocks AS (
  SELECT location_id, start_date, from_json(json_extract(body, '$.hourly'),
    '{"time":["VARCHAR"],"pm10":["DOUBLE"],"pm2_5":["DOUBLE"],"carbon_monoxide":["DOUBLE"],"nitrogen_dioxide":["DOUBLE"],"ozone":["DOUBLE"],"sulphur_dioxide":["DOUBLE"],"european_aqi":["DOUBLE"]}') AS h
  FROM latest
), hours AS (
  SELECT location_id, start_date, CAST(generate_subscripts(h.time, 1) - 1 AS INTEGER) AS pos,
         unnest(h.time) AS t, unnest(h.pm10) AS pm10, unnest(h.pm2_5) AS pm2_5,
         unnest(h.carbon_monoxide) AS carbon_monoxide, unnest(h.nitrogen_dioxide) AS nitrogen_dioxide,
         unnest(h.ozone) AS ozone, unnest(h.sulphur_dioxide) AS sulphur_dioxide, unnest(h.european_aqi) AS european_aqi
  FROM blocks
), rows AS (
  SELECT location_id, start_date, pos, CAST(t AS TIMESTAMP) AS time, CAST(CAST(t AS TIMESTAMP) AS DATE) AS date,
         pm10, pm2_5, carbon_monoxide, nitrogen_dioxide, ozone, sulphur_dioxide, european_aqi
  FROM hours
)
SELECT * FROM rows
