-- uses: listed_couriers
SELECT id, order_id, courier_id, sum_delivery,
       coalesce(courier_id IN (SELECT courier_id FROM dds_couriers), false) AS courier_stored
FROM dds_deliveries
ANTI JOIN (SELECT courier_id FROM dds_couriers EXCEPT SELECT courier_id FROM listed_couriers) USING (courier_id)
