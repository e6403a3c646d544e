-- uses: priced_deliveries, pay_bands
WITH aged AS (
    SELECT *, coalesce(order_ts < DATE '2023-07-16', true) AS is_old FROM priced_deliveries
), rated AS (
    SELECT *, sum(rate) FILTER (is_old) OVER peers AS old_points, count(rate) FILTER (is_old) OVER peers AS old_ratings
    FROM aged WINDOW peers AS (PARTITION BY courier_id)
), sums AS (
    SELECT courier_id, settlement_year, settlement_month, bool_or(is_old) AS has_old, bool_or(NOT is_old) AS has_new,
           round(sum(greatest(sum_delivery * band.pay_share, coalesce(pay_floor, 200))) FILTER (is_old), 2) AS old_sum,
           round(sum(pay), 2) AS new_sum
    FROM rated LEFT JOIN pay_bands AS band ON courier_id IS NOT NULL AND if(
        old_ratings = 0,
        high IS NULL,
        coalesce(old_points >= low * old_ratings, true) AND coalesce(old_points < high * old_ratings, true)
    )
    GROUP BY ALL
)
SELECT courier_id, settlement_year, settlement_month,
       CASE WHEN NOT has_old THEN 'inserted' WHEN has_new THEN 'extended' ELSE 'repriced' END AS merge_action,
       old_sum::DECIMAL(14, 2) AS old_order_sum, new_sum::DECIMAL(14, 2) AS new_order_sum
FROM sums WHERE has_new OR old_sum <> new_sum
