-- Rows of the one-day daily air blocks of the daily extract.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, body
  FROM landed WHERE source = 'air_daily' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), blocks AS (
  SELECT location_id, run_stamp, from_json(json_extract(body, '$.daily'), '{"time":["VARCHAR"],"pm10":["DOUBLE"],"pm2_5":["DOUBLE"],"carbon_monoxide":["DOUBLE"],"nitrogen_dioxide":["DOUBLE"],"ozone":["DOUBLE"],"sulphur_dioxide":["DOUBLE"],"european_aqi":["DOUBLE"]}') AS d
  FROM docs WHERE json_extract(body, '$.daily') IS NOT NULL AND json_type(json_extract(body, '$.daily')) = 'OBJECT'
)
SELECT location_id, run_stamp, CAST(unnest(d.time) AS DATE) AS date, unnest(d.pm10) AS pm10, unnest(d.pm2_5) AS pm2_5, unnest(d.carbon_monoxide) AS carbon_monoxide, unnest(d.nitrogen_dioxide) AS nitrogen_dioxide, unnest(d.ozone) AS ozone, unnest(d.sulphur_dioxide) AS sulphur_dioxide, unnest(d.european_aqi) AS european_aqi
FROM blocks
