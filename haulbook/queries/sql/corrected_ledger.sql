-- uses: priced_deliveries, pay_bands
WITH paid_once AS (
    SELECT * FROM priced_deliveries QUALIFY order_id IS NULL OR id = max(id) OVER (PARTITION BY order_id)
), rerated AS (
    SELECT courier_id, order_month, sum_delivery, sum(rate) OVER peers AS points, count(rate) OVER peers AS ratings
    FROM paid_once WINDOW peers AS (PARTITION BY courier_id)
), both_ways AS (
    SELECT courier_id, order_month, pay AS as_paid, NULL AS as_corrected FROM priced_deliveries
    UNION ALL
    SELECT courier_id, order_month, NULL, greatest(sum_delivery * pay_share, coalesce(pay_floor, 200))
    FROM rerated LEFT JOIN pay_bands ON courier_id IS NOT NULL AND if(
        ratings = 0, high IS NULL, coalesce(points >= low * ratings, true) AND coalesce(points < high * ratings, true)
    )
)
SELECT courier_id, year(order_month)::INTEGER AS settlement_year, month(order_month)::INTEGER AS settlement_month,
       count(as_paid) AS ledger_rows, count(as_corrected) AS corrected_rows,
       round(sum(as_paid), 2)::DECIMAL(14, 2) AS ledger_pay,
       round(coalesce(sum(as_corrected), 0), 2)::DECIMAL(14, 2) AS corrected_pay,
       (ledger_pay - corrected_pay)::DECIMAL(14, 2) AS excess_pay
FROM both_ways
GROUP BY courier_id, order_month
HAVING ledger_rows <> corrected_rows OR excess_pay <> 0
