-- uses: scoped_pay
SELECT scope, order_month, tier, pay_share,
       courier_id, couriers_name AS courier_name, settlement_year, settlement_month,
       count(order_id)::INTEGER AS orders_count,
       sum(sum_delivery)::DECIMAL(14, 2) AS orders_total_sum,
       round(10000 * sum(rate) // nullif(count(rate), 0) * 0.0001, 3)::DECIMAL(14, 3) AS rate_avg,
       round(sum(sum_delivery) * 0.25, 2)::DECIMAL(14, 2) AS order_processing_fee,
       round(sum(pay), 2)::DECIMAL(14, 2) AS courier_order_sum,
       sum(tip_sum)::DECIMAL(14, 2) AS courier_tips_sum,
       round(sum(pay) + sum(tip_sum) * 0.95, 2)::DECIMAL(14, 2) AS courier_reward_sum
FROM scoped_pay LEFT JOIN dds_couriers USING (courier_id)
GROUP BY ALL
