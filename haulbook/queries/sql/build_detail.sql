-- uses: distinct_deliveries
SELECT order_id, order_ts, NULL::VARCHAR AS delivery_id, NULL::TIMESTAMP AS delivery_ts,
       courier_id, rate, sum_delivery, tip_sum
FROM distinct_deliveries
