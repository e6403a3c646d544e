-- uses: courier_sightings
WITH changes AS (
    SELECT *, turn = 1 OR couriers_name IS DISTINCT FROM lag(couriers_name) OVER (
        PARTITION BY courier_id ORDER BY turn
    ) AS renamed
    FROM courier_sightings
), runs AS (
    SELECT courier_id, version_no, couriers_name, min(fetched_at) AS valid_from, count(DISTINCT fetch_id) AS fetch_count
    FROM (SELECT *, count_if(renamed) OVER (PARTITION BY courier_id ORDER BY turn)::INTEGER AS version_no FROM changes)
    GROUP BY ALL
)
SELECT courier_id, version_no, couriers_name, valid_from,
       lead(valid_from) OVER (PARTITION BY courier_id ORDER BY version_no) AS valid_to, fetch_count
FROM runs
