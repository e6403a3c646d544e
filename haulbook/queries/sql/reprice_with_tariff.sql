-- uses: priced_deliveries
WITH couriers AS (
    SELECT courier_id, settlement_year, settlement_month, sum(pay) AS present, sum(CASE
        WHEN courier_id IS NULL THEN 200
        WHEN points < 3.5 * ratings THEN greatest(sum_delivery * 0.04, 90)
        WHEN points < 4.2 * ratings THEN greatest(sum_delivery * 0.06, 120)
        WHEN points < 4.6 * ratings THEN greatest(sum_delivery * 0.07, 160)
        WHEN points < 4.9 * ratings THEN greatest(sum_delivery * 0.09, 180)
        ELSE greatest(sum_delivery * 0.11, 200)
    END) AS proposed
    FROM priced_deliveries GROUP BY ALL
)
SELECT settlement_year, settlement_month,
       round(sum(present), 2)::DECIMAL(24, 2) AS present_pay, round(sum(proposed), 2)::DECIMAL(24, 2) AS proposed_pay,
       count(courier_id) FILTER (proposed > present) AS couriers_gaining,
       count(courier_id) FILTER (proposed < present) AS couriers_losing
FROM couriers GROUP BY ALL
