-- Active locations with no usable current air document.
WITH rows AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) location_id,
         (status = 200 AND body IS NOT NULL AND json_valid(body)) AS usable
  FROM landed WHERE source = 'air_current'
), per AS (
  SELECT location_id, count(*) AS attempts, count(*) FILTER (WHERE usable) AS usable FROM rows GROUP BY 1
)
SELECT l.location_id, trim(l.name) AS name, l.timezone, coalesce(p.attempts, 0)::BIGINT AS attempts
FROM locations l LEFT JOIN per p ON l.location_id = p.location_id
WHERE l.active AND coalesce(p.usable, 0) = 0
