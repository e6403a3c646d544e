SELECT 'deliveries' AS feed, id, workflow_value FROM stg_deliveries
UNION ALL SELECT 'couriers', id, workflow_value FROM stg_couriers
UNION ALL SELECT 'restaurants', id, workflow_value FROM stg_restaurants
