-- uses: courier_objects
SELECT courier_id, couriers_name
FROM courier_objects
WHERE courier_id IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY courier_id)
