-- uses: served_records, stored_payloads
SELECT * FROM stored_payloads
UNION ALL
SELECT feed, (SELECT coalesce(max(id), 0) FROM stored_payloads) + min(turn), workflow_value
FROM served_records ANTI JOIN stored_payloads USING (feed, workflow_value)
WHERE feed <> 'deliveries' OR record_date >= '2023-12-01' AND record_date < '2024-04-01'
GROUP BY feed, workflow_value
