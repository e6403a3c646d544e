-- uses: fetched_records
SELECT feed, fetch_id, page_offset, pos,
       workflow_value ->> '_id' AS record_id, workflow_value ->> 'name' AS record_name
FROM fetched_records WHERE feed <> 'deliveries'
