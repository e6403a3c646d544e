-- Each distinct saved page; `records` is null unless the reply is a JSON array.
SELECT feed, fetch_id, page_offset, fetched_at,
       CASE WHEN json_type(try_cast(reply AS JSON)) = 'ARRAY' THEN json_extract(reply, '$[*]') END AS records
FROM (
    SELECT 'deliveries' AS feed, * FROM delivery_pages
    UNION SELECT 'couriers', * FROM courier_pages
    UNION SELECT 'restaurants', * FROM restaurant_pages
)
