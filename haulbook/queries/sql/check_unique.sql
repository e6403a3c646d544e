-- uses: stored_payloads, saved_records
SELECT feed, workflow_value, count(id) AS stored_count, count(pos) AS incoming_count
FROM (SELECT * FROM stored_payloads UNION ALL BY NAME SELECT * FROM saved_records)
WHERE workflow_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
