-- uses: latest_readable_deliveries
SELECT coalesce(document.order_id, delivery.order_id) AS order_id, CASE
           WHEN document.order_id IS NULL THEN 'no_order'
           WHEN id IS NULL THEN if(final_status = 'CLOSED', 'no_delivery', NULL)
           WHEN final_status IS DISTINCT FROM 'CLOSED' THEN 'not_closed'
           WHEN order_cost <> sum_delivery THEN 'amount_differs'
       END AS problem,
       order_date, order_cost, id AS stg_id, sum_delivery
FROM order_docs AS document FULL JOIN latest_readable_deliveries AS delivery ON document.order_id = delivery.order_id
WHERE problem IS NOT NULL
