SELECT (from_date + INTERVAL 1 MONTH + INTERVAL 9 DAY)::DATE AS as_of, from_date, to_date,
       count(*) FILTER (order_date > from_date AND order_date < to_date) AS orders_in_window,
       count(*) AS orders_in_month, ceil(orders_in_window / 50)::BIGINT + 1 AS page_budget
FROM (
    SELECT order_date, date_trunc('month', order_date)::TIMESTAMP AS from_date,
           last_day(order_date)::TIMESTAMP AS to_date
    FROM order_docs WHERE order_date IS NOT NULL
)
GROUP BY from_date, to_date
