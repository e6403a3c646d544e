-- uses: priced_deliveries, pay_bands
SELECT courier_id, settlement_year, settlement_month, band.tier, band.pay_share,
       round(sum(greatest(sum_delivery * band.pay_share, pay_floor)), 2)::DECIMAL(14, 2) AS courier_order_sum,
       band.tier = delivery.tier AS is_current
FROM (SELECT *, unnest([1, 2, 3, 4]) AS tried FROM priced_deliveries WHERE courier_id IS NOT NULL) AS delivery
JOIN pay_bands AS band ON band.tier = tried
GROUP BY ALL
