-- uses: saved_pages
-- Every offset that a fetch asks for, through the one at which it meets an `ending`.
WITH fetches AS (
    SELECT feed, fetch_id, min(fetched_at) AS started_at,
           (date_trunc('month', started_at) - INTERVAL 1 MONTH)::TIMESTAMP AS from_date,
           (date_trunc('month', started_at) - INTERVAL 1 DAY)::TIMESTAMP AS to_date
    FROM saved_pages GROUP BY feed, fetch_id
), budgets AS (
    SELECT *, (SELECT count(*) FROM order_docs WHERE order_date > from_date AND order_date < to_date) AS orders
    FROM fetches
), requests AS (
    SELECT *, unnest(range(0, 50 * page_budget, 50)) AS page_offset
    FROM (SELECT *, if(feed = 'deliveries', (orders + 49) // 50 + 1, 2000) AS page_budget FROM budgets)
), steps AS (
    SELECT *, CASE WHEN fetched_at IS NULL THEN 'missing_page'
                   WHEN records IS NULL THEN 'bad_reply'
                   WHEN len(records) < 50 THEN 'complete' END AS ending
    FROM requests LEFT JOIN saved_pages USING (feed, fetch_id, page_offset)
    QUALIFY count(ending) OVER (
        PARTITION BY feed, fetch_id ORDER BY page_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
)
SELECT feed, fetch_id, page_offset, started_at, from_date, to_date, page_budget, len(records) AS record_count,
       coalesce(max(ending) OVER (PARTITION BY feed, fetch_id), 'capped') AS outcome
FROM steps
