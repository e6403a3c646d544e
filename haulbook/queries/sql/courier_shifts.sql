WITH pauses AS (
    SELECT *, order_ts > lag(order_ts) OVER (PARTITION BY courier_id ORDER BY order_ts) + INTERVAL 2 HOURS AS rested
    FROM dds_deliveries WHERE courier_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT courier_id, min(order_ts) AS shift_start, max(order_ts) AS shift_end, count(*) AS row_count,
       sum(sum_delivery)::DECIMAL(24, 2) AS amount_sum, sum(tip_sum)::DECIMAL(24, 2) AS tips_sum
FROM (SELECT *, count(*) FILTER (rested) OVER (PARTITION BY courier_id ORDER BY order_ts) AS shift_no FROM pauses)
GROUP BY courier_id, shift_no
