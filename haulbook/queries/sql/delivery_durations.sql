-- uses: latest_readable_deliveries
WITH timings AS (
    SELECT courier_id, date_trunc('month', order_ts)::DATE AS order_month, count(*) AS orders_count,
           list_sort(list(date_diff('second', order_ts, delivery_ts)) FILTER (delivery_ts >= order_ts)) AS sorted
    FROM latest_readable_deliveries WHERE courier_id IS NOT NULL AND order_ts IS NOT NULL
    GROUP BY ALL
)
SELECT courier_id, order_month, orders_count, coalesce(len(sorted), 0) AS timed_count,
       sorted[ceil(timed_count / 2)::BIGINT] AS median_seconds,
       sorted[ceil(9 * timed_count / 10)::BIGINT] AS p90_seconds,
       sorted[-1] AS max_seconds
FROM timings
