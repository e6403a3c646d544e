SELECT id, payload ->> '_id' AS restaurant_id, payload ->> 'name' AS rest_name
FROM (SELECT id, try_cast(workflow_value AS JSON) AS payload FROM stg_restaurants)
WHERE json_type(payload) = 'OBJECT'
