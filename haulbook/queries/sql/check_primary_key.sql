-- uses: courier_objects
SELECT courier_id, if(courier_id IS NULL, 'null_key', 'repeated_key') AS problem,
       count(DISTINCT [couriers_name]) AS name_count, count(*) AS payload_count,
       min(id) AS first_id, max(id) AS last_id
FROM courier_objects
GROUP BY courier_id
HAVING courier_id IS NULL OR name_count > 1
