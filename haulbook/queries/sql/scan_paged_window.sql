-- uses: fetched_records
SELECT fetch_id, page_offset, pos, from_date, to_date, workflow_value ->> 'order_id' AS order_id,
       workflow_value ->> 'order_ts' AS order_ts, workflow_value ->> 'courier_id' AS courier_id
FROM fetched_records WHERE feed = 'deliveries'
