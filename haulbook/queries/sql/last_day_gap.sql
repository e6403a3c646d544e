-- uses: latest_readable_deliveries
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS closed_orders,
       count(*) FILTER (in_gap) AS gap_orders, count(*) FILTER (in_gap AND id IS NULL) AS missing_orders,
       coalesce(sum(order_cost) FILTER (in_gap AND id IS NULL), 0)::DECIMAL(24, 2) AS missing_cost
FROM (SELECT *, order_date > last_day(order_date)::TIMESTAMP AS in_gap FROM order_docs)
LEFT JOIN latest_readable_deliveries USING (order_id)
WHERE final_status = 'CLOSED' AND order_date IS NOT NULL
GROUP BY ALL
