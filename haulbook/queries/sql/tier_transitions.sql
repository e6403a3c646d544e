-- uses: scoped_ledger
WITH worked AS (
    SELECT courier_id, order_month, tier FROM scoped_ledger
    WHERE scope = 'month' AND courier_id IS NOT NULL AND order_month IS NOT NULL
), month_before AS (
    SELECT courier_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, tier FROM worked
)
SELECT order_month, coalesce(month_before.tier, 0) AS from_tier, coalesce(worked.tier, 0) AS to_tier,
       count(*) AS courier_count
FROM worked FULL JOIN month_before USING (courier_id, order_month)
WHERE order_month > (SELECT min(order_month) FROM worked) AND order_month <= (SELECT max(order_month) FROM worked)
GROUP BY ALL
