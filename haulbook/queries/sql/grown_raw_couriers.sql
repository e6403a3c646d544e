-- uses: unseen_payloads
SELECT * FROM stg_couriers
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stg_couriers) + arrival, workflow_value
FROM unseen_payloads WHERE feed = 'couriers'
