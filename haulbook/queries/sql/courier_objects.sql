SELECT id, payload ->> '_id' AS courier_id, payload ->> 'name' AS couriers_name
FROM (SELECT id, try_cast(workflow_value AS JSON) AS payload FROM stg_couriers)
WHERE json_type(payload) = 'OBJECT'
