-- uses: scoped_ledger
SELECT courier_id, courier_name, order_month, settlement_year, settlement_month, courier_reward_sum AS reward
FROM scoped_ledger WHERE scope = 'lifetime' AND courier_id IS NOT NULL AND order_month IS NOT NULL
