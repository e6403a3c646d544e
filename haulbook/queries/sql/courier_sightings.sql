-- uses: saved_records
SELECT *, row_number() OVER (PARTITION BY courier_id ORDER BY fetched_at, fetch_id, page_offset, pos) AS turn
FROM (SELECT *, workflow_value ->> '_id' AS courier_id, workflow_value ->> 'name' AS couriers_name FROM saved_records)
WHERE feed = 'couriers' AND courier_id IS NOT NULL
