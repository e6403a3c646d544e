-- uses: fetched_records, stored_payloads
SELECT feed, arrival, workflow_value,
       if(feed = 'deliveries', from_date, NULL) AS from_date, if(feed = 'deliveries', to_date, NULL) AS to_date
FROM (SELECT *, row_number() OVER (ORDER BY started_at, fetch_id, page_offset, pos) AS arrival FROM fetched_records)
ANTI JOIN stored_payloads USING (feed, workflow_value)
QUALIFY arrival = min(arrival) OVER (PARTITION BY feed, workflow_value)
