-- Registry entries sharing exact coordinates, with ids, cleaned names and active count.
SELECT latitude, longitude,
       list_sort(list(location_id)) AS ids,
       list_sort(list(DISTINCT lower(trim(name))) FILTER (WHERE name IS NOT NULL)) AS names,
       count(*) FILTER (WHERE active) AS active_ids
FROM locations
GROUP BY latitude, longitude
HAVING count(*) >= 2
