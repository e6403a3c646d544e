-- uses: parsed_deliveries, listed_couriers
SELECT order_id, order_ts, courier_id, rate, sum_delivery, tip_sum
FROM parsed_deliveries
WHERE is_valid AND (courier_id IS NULL OR courier_id IN (SELECT courier_id FROM listed_couriers))
GROUP BY order_id, order_ts, courier_id, rate, sum_delivery, tip_sum, exact_sum, exact_tip
