-- uses: saved_pages, fetch_steps
SELECT feed, fetch_id, page_budget, outcome, count(record_count) AS pages_read,
       coalesce(sum(record_count), 0)::BIGINT AS records_read,
       (any_value(saved) - records_read)::BIGINT AS records_unread
FROM fetch_steps
JOIN (SELECT feed, fetch_id, coalesce(sum(len(records)), 0) AS saved FROM saved_pages GROUP BY ALL)
    USING (feed, fetch_id)
GROUP BY feed, fetch_id, page_budget, outcome
