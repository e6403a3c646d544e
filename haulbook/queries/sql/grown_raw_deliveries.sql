-- uses: unseen_payloads
SELECT * FROM stg_deliveries
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stg_deliveries) + arrival, workflow_value, from_date, to_date
FROM unseen_payloads WHERE feed = 'deliveries'
