-- uses: courier_sightings
SELECT courier_id, couriers_name, fetched_at AS last_seen_at
FROM courier_sightings QUALIFY turn = max(turn) OVER (PARTITION BY courier_id)
UNION ALL
SELECT courier_id, couriers_name, NULL FROM dds_couriers ANTI JOIN courier_sightings USING (courier_id)
