-- uses: latest_valid_deliveries, restaurant_objects
SELECT restaurant.id AS restaurant_id, rest_name,
       year(order_ts)::INTEGER AS settlement_year, month(order_ts)::INTEGER AS settlement_month,
       count(*) AS orders_count, sum(sum_delivery)::DECIMAL(24, 2) AS orders_total_sum,
       round(sum(sum_delivery) * 0.25, 2)::DECIMAL(24, 2) AS order_processing_fee
FROM latest_valid_deliveries
LEFT JOIN order_docs USING (order_id)
LEFT JOIN (FROM restaurant_objects QUALIFY id = max(id) OVER (PARTITION BY restaurant_id)) AS listed
    ON listed.restaurant_id = restaurant.id
GROUP BY ALL
