-- uses: parsed_deliveries
SELECT id, order_id, order_ts, courier_id, rate, sum_delivery, tip_sum, bad_fields FROM parsed_deliveries
