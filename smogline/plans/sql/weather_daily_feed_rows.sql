-- Rows of the one-day daily weather blocks of the daily extract.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, body
  FROM landed WHERE source = 'weather_daily' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), blocks AS (
  SELECT location_id, run_stamp, from_json(json_extract(body, '$.daily'), '{"time":["VARCHAR"],"temperature_2m_max":["DOUBLE"],"temperature_2m_min":["DOUBLE"],"temperature_2m_mean":["DOUBLE"],"precipitation_sum":["DOUBLE"],"windspeed_10m_mean":["DOUBLE"]}') AS d
  FROM docs WHERE json_extract(body, '$.daily') IS NOT NULL AND json_type(json_extract(body, '$.daily')) = 'OBJECT'
)
SELECT location_id, run_stamp, CAST(unnest(d.time) AS DATE) AS date, unnest(d.temperature_2m_max) AS temp_max, unnest(d.temperature_2m_min) AS temp_min, unnest(d.temperature_2m_mean) AS temp_mean, unnest(d.precipitation_sum) AS precipitation, unnest(d.windspeed_10m_mean) AS wind_mean
FROM blocks
