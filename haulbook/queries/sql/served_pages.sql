-- uses: served_records
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY feed ORDER BY turn) - 1) // 50 * 50 AS page_offset
    FROM served_records WHERE feed <> 'deliveries' OR record_date BETWEEN '2024-03-01' AND '2024-03-31'
), asked AS (
    SELECT feed, unnest(generate_series(0, count(turn), 50)) AS page_offset
    FROM (VALUES ('deliveries'), ('couriers'), ('restaurants')) AS feeds (feed) LEFT JOIN numbered USING (feed)
    GROUP BY feed
), budget AS (
    SELECT (count(*) + 49) // 50 + 1 AS pages
    FROM order_docs WHERE order_date > '2024-03-01' AND order_date < '2024-03-31'
)
SELECT feed, 1::BIGINT AS fetch_id, page_offset, TIMESTAMP '2024-04-12 09:00:00' AS fetched_at,
       concat('[', string_agg(workflow_value, ',' ORDER BY turn), ']') AS reply, count(turn)::INTEGER AS record_count,
       page_offset >= 50 * if(feed = 'deliveries', (SELECT pages FROM budget), 2000) AS beyond_page_limit
FROM asked LEFT JOIN numbered USING (feed, page_offset)
GROUP BY feed, page_offset
