-- Documents of the latest run per source and location, bodies not inspected.
WITH docs AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date)
         source, location_id, run_stamp, start_date, end_date, landed_at
  FROM landed
  WHERE status = 200 AND body IS NOT NULL
)
SELECT * FROM docs d
WHERE run_stamp = (SELECT max(run_stamp) FROM docs e WHERE e.source = d.source AND e.location_id = d.location_id)
