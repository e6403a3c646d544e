-- uses: courier_objects
SELECT courier_id, couriers_name, count(*) AS payload_count FROM courier_objects GROUP BY ALL
