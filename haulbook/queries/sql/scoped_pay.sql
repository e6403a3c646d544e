-- uses: pay_bands
-- Every delivery priced three times: by the all-time rating, by the month's, and by that at the month's close.
WITH dated AS (
    SELECT *, date_trunc('month', order_ts)::DATE AS order_month,
           year(order_ts)::INTEGER AS settlement_year, month(order_ts)::INTEGER AS settlement_month
    FROM dds_deliveries
), rated AS (
    SELECT *, 'lifetime' AS scope, sum(rate) OVER peers AS points, count(rate) OVER peers AS ratings
    FROM dated WINDOW peers AS (PARTITION BY courier_id)
    UNION ALL
    SELECT *, 'month', sum(rate) OVER peers, count(rate) OVER peers
    FROM dated WINDOW peers AS (PARTITION BY courier_id, order_month)
    UNION ALL
    SELECT *, 'close', sum(rate) OVER peers, count(rate) OVER peers
    FROM dated WHERE order_ts IS NOT NULL WINDOW peers AS (PARTITION BY courier_id ORDER BY order_month)
)
SELECT rated.*, tier, pay_share, coalesce(pay_floor, 200) AS minimum, sum_delivery * pay_share AS base,
       greatest(base, minimum)::DECIMAL(18, 4) AS pay
FROM rated LEFT JOIN pay_bands ON courier_id IS NOT NULL AND if(
    ratings = 0, high IS NULL, coalesce(points >= low * ratings, true) AND coalesce(points < high * ratings, true)
)
