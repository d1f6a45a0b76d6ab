-- Monthly station index per location and index key.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id, run_stamp, body
  FROM landed WHERE source = 'station' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), keyed AS (
  SELECT location_id, json_extract_string(body, '$.data.time.iso') AS iso, body,
         unnest(json_keys(json_extract(body, '$.data.iaqi'))) AS name
  FROM docs
), vals AS (
  SELECT location_id, name,
         CASE WHEN regexp_matches(iso, '(Z|[+-]\d\d(:?\d\d)?)$') THEN CAST(CAST(iso AS TIMESTAMPTZ) AS TIMESTAMP)
              ELSE CAST(iso AS TIMESTAMP) END AS ts,
         TRY_CAST(json_extract_string(json_extract(body, '$.data.iaqi'), '$."' || name || '".v') AS DOUBLE) AS v
  FROM keyed
)
SELECT location_id, CAST(date_trunc('month', ts) AS DATE) AS month, name,
       count(CASE WHEN isnan(v) THEN NULL ELSE v END) AS readings,
       avg(CASE WHEN isnan(v) THEN NULL ELSE v END) AS mean_index,
       max(CASE WHEN isnan(v) THEN NULL ELSE v END) AS max_index
FROM vals WHERE ts IS NOT NULL GROUP BY 1, 2, 3
