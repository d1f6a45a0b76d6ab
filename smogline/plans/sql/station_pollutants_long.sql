-- One row per station document and key of its index map.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, body
  FROM landed WHERE source = 'station' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), keyed AS (
  SELECT location_id, run_stamp, CASE WHEN regexp_matches(json_extract_string(body, '$.data.time.iso'), '(Z|[+-]\d\d(:?\d\d)?)$') THEN CAST(CAST(json_extract_string(body, '$.data.time.iso') AS TIMESTAMPTZ) AS TIMESTAMP) ELSE CAST(json_extract_string(body, '$.data.time.iso') AS TIMESTAMP) END AS "timestamp", body,
         unnest(json_keys(json_extract(body, '$.data.iaqi'))) AS name
  FROM docs
)
SELECT location_id, run_stamp, "timestamp", name,
       TRY_CAST(json_extract_string(json_extract(body, '$.data.iaqi'), '$."' || name || '".v') AS DOUBLE) AS value
FROM keyed
