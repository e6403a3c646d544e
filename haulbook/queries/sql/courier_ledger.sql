-- uses: scoped_ledger
SELECT * EXCLUDE (scope, order_month, tier, pay_share) FROM scoped_ledger WHERE scope = 'lifetime'
