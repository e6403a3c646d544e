-- uses: latest_readable_deliveries
WITH trips AS (
    SELECT order_id, courier_id, order_ts, delivery_ts FROM latest_readable_deliveries
    WHERE courier_id IS NOT NULL AND delivery_ts > order_ts
), loads AS (
    SELECT trip.order_id, courier_id, trip.order_ts, count(*) AS open_orders
    FROM trips AS trip JOIN trips AS other USING (courier_id)
    WHERE other.order_ts <= trip.order_ts AND trip.order_ts < other.delivery_ts
    GROUP BY ALL
)
SELECT courier_id, date_trunc('month', order_ts)::DATE AS order_month, count(*) AS orders_count,
       count(*) FILTER (open_orders > 1) AS stacked_orders, max(open_orders) AS peak_open,
       first(order_ts ORDER BY open_orders DESC, order_ts) AS peak_at
FROM loads
GROUP BY ALL
