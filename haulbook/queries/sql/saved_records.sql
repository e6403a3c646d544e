-- uses: saved_pages
SELECT feed, fetch_id, page_offset, fetched_at,
       (generate_subscripts(records, 1) - 1)::INTEGER AS pos,
       coalesce(unnest(records)::VARCHAR, 'null') AS workflow_value
FROM saved_pages
