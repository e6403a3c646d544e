-- uses: parsed_deliveries
SELECT from_date, date_trunc('month', order_ts)::DATE AS order_month,
       date_diff('month', order_ts, from_date)::INTEGER AS months_late,
       count(*) AS late_rows, count(*) FILTER (is_first) AS first_seen_rows,
       coalesce(sum(sum_delivery), 0)::DECIMAL(24, 2) AS late_amount
FROM (
    SELECT *, order_id IS NULL OR id = min(id) OVER (PARTITION BY order_id) AS is_first
    FROM parsed_deliveries WHERE readable
)
WHERE order_ts < from_date
GROUP BY ALL
