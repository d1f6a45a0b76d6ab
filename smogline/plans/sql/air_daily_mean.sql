-- Daily means of the seven air variables from the latest air backfill run per location.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, start_date, body
  FROM landed WHERE source = 'air_history' AND status = 200 AND body IS NOT NULL
), latest AS (
  SELECT * FROM docs d WHERE run_stamp = (SELECT max(run_stamp) FROM docs e WHERE e.location_id = d.location_id)
), blocks AS (
  SELECT location_id, from_json(json_extract(body, '$.hourly'),
    '{"time":["VARCHAR"],"pm10":["DOUBLE"],"pm2_5":["DOUBLE"],"carbon_monoxide":["DOUBLE"],"nitrogen_dioxide":["DOUBLE"],"ozone":["DOUBLE"],"sulphur_dioxide":["DOUBLE"],"european_aqi":["DOUBLE"]}') AS h
  FROM latest
), hours AS (
  SELECT location_id, unnest(h.time) AS t, unnest(h.pm10) AS pm10, unnest(h.pm2_5) AS pm2_5,
         unnest(h.carbon_monoxide) AS carbon_monoxide, unnest(h.nitrogen_dioxide) AS nitrogen_dioxide,
         unnest(h.ozone) AS ozone, unnest(h.sulphur_dioxide) AS sulphur_dioxide, unnest(h.european_aqi) AS european_aqi
  FROM blocks
)
SELECT location_id, CAST(CAST(t AS TIMESTAMP) AS DATE) AS date,
       avg(CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) AS pm10,
       avg(CASE WHEN isnan(pm2_5) THEN NULL ELSE pm2_5 END) AS pm2_5,
       avg(CASE WHEN isnan(nitrogen_dioxide) THEN NULL ELSE nitrogen_dioxide END) AS nitrogen_dioxide,
       avg(CASE WHEN isnan(ozone) THEN NULL ELSE ozone END) AS ozone,
       avg(CASE WHEN isnan(sulphur_dioxide) THEN NULL ELSE sulphur_dioxide END) AS sulphur_dioxide,
       avg(CASE WHEN isnan(carbon_monoxide) THEN NULL ELSE carbon_monoxide END) AS carbon_monoxide,
       avg(CASE WHEN isnan(european_aqi) THEN NULL ELSE european_aqi END) AS european_aqi
FROM hours
WHERE t IS NOT NULL
GROUP BY 1, 2
