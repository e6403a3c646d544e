-- uses: courier_ledger
SELECT courier_id, courier_name, settlement_year, settlement_month,
       courier_order_sum, courier_tips_sum, courier_reward_sum, DATE '2023-10-10' AS payment_date
FROM courier_ledger WHERE settlement_year = 2023 AND settlement_month = 9
