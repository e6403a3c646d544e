-- uses: parsed_deliveries
SELECT document.order_id, order_date, count(id) AS match_count, min(delivery_ts) AS delivered_at,
       count(id) = 0 AS overdue
FROM order_docs AS document
LEFT JOIN (FROM parsed_deliveries WHERE readable) AS delivery
    ON delivery.order_id = document.order_id AND delivery_ts BETWEEN order_date AND order_date + INTERVAL 90 MINUTES
WHERE final_status = 'CLOSED' AND order_date IS NOT NULL
GROUP BY ALL
