-- uses: priced_deliveries
WITH cases AS (
    SELECT settlement_year, settlement_month, pay, unnest([
        if(courier_id IS NULL, 'null_courier', NULL),
        if(order_id IS NULL, 'null_order_id', NULL),
        if(order_ts IS NULL, 'null_order_ts', NULL),
        if(sum_delivery IS NULL, 'null_amount', NULL),
        if(courier_id IS NOT NULL AND ratings = 0, 'unrated_courier', NULL),
        if(count(tip_sum) OVER (PARTITION BY courier_id, order_month) = 0, 'null_reward', NULL)
    ]) AS null_case
    FROM priced_deliveries
)
SELECT settlement_year, settlement_month, null_case, count(*) AS row_count,
       round(sum(pay), 2)::DECIMAL(24, 2) AS pay_sum
FROM cases WHERE null_case IS NOT NULL GROUP BY ALL
