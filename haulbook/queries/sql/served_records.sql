-- What the service lists on the morning of 12 April 2024, with each record's turn in its feed.
SELECT feed, record_date, payload AS workflow_value, row_number() OVER (
    PARTITION BY feed ORDER BY if(feed = 'deliveries', record_date::VARCHAR, record_id) NULLS LAST, id
) AS turn
FROM service_records
WHERE listed_from <= '2024-04-12 09:00:00' AND coalesce(listed_to > '2024-04-12 09:00:00', true)
  AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
