-- uses: scoped_ledger
SELECT overall.courier_id, overall.settlement_year, overall.settlement_month,
       overall.pay_share AS lifetime_share, monthly.pay_share AS monthly_share,
       overall.courier_order_sum AS lifetime_pay, monthly.courier_order_sum AS monthly_pay,
       (monthly_pay - lifetime_pay)::DECIMAL(14, 2) AS pay_difference
FROM scoped_ledger AS overall
JOIN scoped_ledger AS monthly
    ON monthly.courier_id = overall.courier_id AND monthly.order_month IS NOT DISTINCT FROM overall.order_month
WHERE overall.scope = 'lifetime' AND monthly.scope = 'month' AND overall.pay_share <> monthly.pay_share
