-- uses: parsed_deliveries, listed_couriers, courier_sightings
SELECT id, order_id, courier_id, sum_delivery, released_at IS NOT NULL AS released, released_at
FROM parsed_deliveries
ANTI JOIN listed_couriers USING (courier_id)
LEFT JOIN (SELECT courier_id, min(fetched_at) AS released_at FROM courier_sightings GROUP BY ALL) USING (courier_id)
WHERE is_valid AND courier_id IS NOT NULL
