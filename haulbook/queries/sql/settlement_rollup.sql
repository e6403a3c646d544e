-- uses: courier_ledger
SELECT CASE grouping(settlement_year, settlement_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END
           AS total_level,
       settlement_year, settlement_month, count(DISTINCT courier_id) AS courier_count,
       coalesce(sum(orders_total_sum), 0)::DECIMAL(24, 2) AS amount_sum,
       coalesce(sum(courier_order_sum), 0)::DECIMAL(24, 2) AS pay_sum,
       coalesce(sum(order_processing_fee), 0)::DECIMAL(24, 2) AS fee_sum,
       coalesce(sum(courier_reward_sum), 0)::DECIMAL(24, 2) AS reward_sum
FROM courier_ledger GROUP BY ROLLUP (settlement_year, settlement_month)
