-- uses: parsed_deliveries
SELECT * FROM parsed_deliveries
WHERE readable AND order_id IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY order_id)
