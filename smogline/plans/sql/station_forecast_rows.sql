-- Daily forecast rows of the latest readable station document per location.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, body
  FROM landed WHERE source = 'station' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), latest AS (
  SELECT * FROM docs d WHERE run_stamp = (SELECT max(run_stamp) FROM docs e WHERE e.location_id = d.location_id)
), pollutants AS (
  SELECT location_id, body, unnest(json_keys(json_extract(body, '$.data.forecast.daily'))) AS pollutant FROM latest
), items AS (
  SELECT location_id, pollutant,
         unnest(CAST(json_extract(body, '$.data.forecast.daily."' || pollutant || '"') AS JSON[])) AS item
  FROM pollutants
)
SELECT location_id, pollutant, TRY_CAST(json_extract_string(item, '$.day') AS DATE) AS day,
       TRY_CAST(json_extract_string(item, '$.avg') AS DOUBLE) AS avg,
       TRY_CAST(json_extract_string(item, '$.max') AS DOUBLE) AS max,
       TRY_CAST(json_extract_string(item, '$.min') AS DOUBLE) AS min
FROM items
