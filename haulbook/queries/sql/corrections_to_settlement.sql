-- uses: corrected_deliveries as dds_deliveries, courier_ledger
SELECT courier_id, settlement_year, settlement_month,
       courier_order_sum, courier_tips_sum, courier_reward_sum, DATE '2024-02-10' AS payment_date
FROM courier_ledger WHERE settlement_year = 2024 AND settlement_month = 1
