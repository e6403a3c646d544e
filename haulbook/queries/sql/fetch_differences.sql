-- uses: fetch_steps, fetched_records
WITH listings AS (
    SELECT fetch_id, workflow_value ->> 'order_id' AS order_id, workflow_value
    FROM fetched_records WHERE feed = 'deliveries' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, order_id ORDER BY page_offset DESC, pos DESC) = 1
), pairs AS (
    SELECT from_date, fetch_id, lag(fetch_id) OVER (PARTITION BY from_date ORDER BY started_at, fetch_id) AS previous_id
    FROM (SELECT DISTINCT from_date, fetch_id, started_at, feed, outcome FROM fetch_steps)
    WHERE feed = 'deliveries' AND outcome = 'complete'
    QUALIFY previous_id IS NOT NULL
), earlier AS (
    SELECT pairs.*, order_id, workflow_value FROM pairs JOIN listings ON listings.fetch_id = previous_id
), later AS (
    SELECT pairs.*, order_id, workflow_value FROM pairs JOIN listings ON listings.fetch_id = pairs.fetch_id
)
SELECT from_date, previous_id AS previous_fetch_id, fetch_id, order_id,
       CASE WHEN earlier.workflow_value IS NULL THEN 'added'
            WHEN later.workflow_value IS NULL THEN 'withdrawn'
            ELSE 'changed' END AS difference
FROM earlier FULL JOIN later USING (from_date, previous_id, fetch_id, order_id)
WHERE earlier.workflow_value IS DISTINCT FROM later.workflow_value
