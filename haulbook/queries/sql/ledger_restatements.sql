-- uses: scoped_ledger
SELECT courier_id, settlement_year, settlement_month,
       closing.pay_share AS share_at_close, today.pay_share AS share_now,
       closing.courier_order_sum AS pay_at_close, today.courier_order_sum AS pay_now,
       (pay_now - pay_at_close)::DECIMAL(14, 2) AS adjustment
FROM scoped_ledger AS closing JOIN scoped_ledger AS today USING (courier_id, settlement_year, settlement_month)
WHERE closing.scope = 'close' AND today.scope = 'lifetime' AND closing.pay_share <> today.pay_share
