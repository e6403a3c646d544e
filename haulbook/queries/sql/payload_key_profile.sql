-- uses: stored_payloads
WITH payloads AS (
    SELECT feed, id, try_cast(workflow_value AS JSON) AS payload FROM stored_payloads
), members AS (
    SELECT feed, payloads.id, member.key AS json_key, CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(member.type)
        ELSE 'number'
    END AS json_type
    FROM payloads, json_each(payload) AS member
    WHERE json_type(payload) = 'OBJECT'
    UNION ALL
    SELECT feed, id, NULL, 'not_object' FROM payloads WHERE json_type(payload) IS DISTINCT FROM 'OBJECT'
)
SELECT feed, json_key, json_type, count(*) AS payload_count, min(id) AS first_id, max(id) AS last_id
FROM members GROUP BY ALL
