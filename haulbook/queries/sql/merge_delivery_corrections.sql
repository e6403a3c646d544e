-- uses: latest_valid_deliveries
WITH sides AS (
    SELECT false AS is_change, order_id, order_ts, courier_id, rate, sum_delivery, tip_sum
    FROM dds_deliveries WHERE order_id IS NOT NULL QUALIFY id = max(id) OVER (PARTITION BY order_id)
    UNION ALL
    SELECT true, order_id, order_ts, courier_id, rate, sum_delivery, tip_sum FROM latest_valid_deliveries
)
SELECT * EXCLUDE (is_change), CASE
    WHEN count(*) OVER (PARTITION BY order_id) = 1 THEN if(is_change, 'inserted', 'kept')
    WHEN count(*) OVER (PARTITION BY order_id, order_ts, courier_id, rate, sum_delivery, tip_sum) = 2 THEN 'unchanged'
    ELSE 'updated'
END AS merge_action
FROM sides
QUALIFY is_change = max(is_change) OVER (PARTITION BY order_id)
