SELECT order_ts::DATE AS order_day, count(*) AS row_count, count(order_id) AS orders_count,
       sum(sum_delivery)::DECIMAL(24, 2) AS amount_sum,
       round(sum(sum_delivery) * 0.25, 2)::DECIMAL(24, 2) AS fee_sum,
       sum(tip_sum)::DECIMAL(24, 2) AS tips_sum,
       round(10000 * sum(rate) // nullif(count(rate), 0) * 0.0001, 3)::DECIMAL(14, 3) AS rate_avg
FROM dds_deliveries WHERE order_ts IS NOT NULL GROUP BY ALL
