-- uses: saved_records, fetch_steps
SELECT * FROM saved_records JOIN fetch_steps USING (feed, fetch_id, page_offset)
WHERE outcome IN ('complete', 'capped')
