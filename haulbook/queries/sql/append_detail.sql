-- uses: parsed_deliveries, listed_couriers
SELECT id AS stored_id, order_id, order_ts, courier_id, rate, sum_delivery, tip_sum FROM dds_deliveries
UNION ALL
SELECT NULL, order_id, order_ts, courier_id, rate, sum_delivery, tip_sum
FROM parsed_deliveries
WHERE is_valid AND (
    courier_id IS NULL
    OR courier_id IN (SELECT courier_id FROM listed_couriers UNION SELECT courier_id FROM dds_couriers)
)
GROUP BY order_id, order_ts, courier_id, rate, sum_delivery, tip_sum, exact_sum, exact_tip
