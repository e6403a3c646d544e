-- uses: parsed_deliveries, listed_couriers
SELECT id, order_id, courier_id, sum_delivery
FROM parsed_deliveries ANTI JOIN listed_couriers USING (courier_id)
WHERE readable AND courier_id IS NOT NULL
