-- uses: saved_records
SELECT id AS stored_id, workflow_value, from_date, to_date FROM stg_deliveries
UNION ALL
SELECT NULL, workflow_value,
       date_trunc('month', min(fetched_at)) - INTERVAL 1 MONTH, date_trunc('month', min(fetched_at)) - INTERVAL 1 DAY
FROM saved_records ANTI JOIN stg_deliveries USING (workflow_value)
WHERE feed = 'deliveries'
GROUP BY workflow_value
