-- uses: priced_deliveries
SELECT id, order_id, courier_id, settlement_year, settlement_month, pay_share, pay,
       base IS NULL OR base < minimum AS floor_applied
FROM priced_deliveries
