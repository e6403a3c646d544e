-- uses: parsed_deliveries, listed_couriers, courier_sightings
WITH acceptable AS (
    SELECT courier_id FROM dds_couriers
    UNION SELECT courier_id FROM listed_couriers
    UNION SELECT courier_id FROM courier_sightings
), versions AS (
    SELECT false AS is_raw, id, order_id, order_ts, courier_id, rate, sum_delivery, tip_sum FROM dds_deliveries
    UNION ALL
    SELECT true, id, order_id, order_ts, courier_id, rate, sum_delivery, tip_sum FROM parsed_deliveries
    WHERE is_valid AND (courier_id IS NULL OR courier_id IN (SELECT courier_id FROM acceptable))
)
SELECT * FROM versions WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY is_raw DESC, id DESC) = 1
