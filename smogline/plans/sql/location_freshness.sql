-- Per active location and feed: the latest run stamp with a usable document and its age in hours at the latest landing.
WITH rows AS (
  SELECT DISTINCT ON (source, run_stamp, location_id, start_date) source, run_stamp, location_id,
         (status = 200 AND body IS NOT NULL AND json_valid(body)) AS ok
  FROM landed
), latest AS (
  SELECT location_id, source, max(run_stamp) AS last_usable_stamp FROM rows WHERE ok GROUP BY 1, 2
), pairs AS (
  SELECT l.location_id, f.source FROM locations l, feeds f WHERE l.active
), as_of AS (
  SELECT max(epoch_us(landed_at)) AS us FROM landed
)
SELECT p.location_id, p.source, t.last_usable_stamp,
       (a.us - epoch_us(strptime(t.last_usable_stamp, '%Y-%m-%d_%H-%M'))) / 3600000000.0 AS age_hours
FROM pairs p LEFT JOIN latest t ON p.location_id = t.location_id AND p.source = t.source, as_of a
