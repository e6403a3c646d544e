-- uses: priced_deliveries
SELECT order_id, count(*) AS row_count, count(DISTINCT courier_id) AS courier_count, kept_id,
       round(sum(pay) FILTER (id < kept_id), 2)::DECIMAL(24, 2) AS excess_pay,
       coalesce(sum(tip_sum) FILTER (id < kept_id), 0)::DECIMAL(24, 2) AS excess_tips
FROM (SELECT *, max(id) OVER (PARTITION BY order_id) AS kept_id FROM priced_deliveries)
WHERE order_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
