SELECT place // 50 * 50 AS page_offset, count(*)::INTEGER AS row_count, list(id ORDER BY place) AS ids,
       first(order_ts ORDER BY place) AS first_ts, last(order_ts ORDER BY place) AS last_ts
FROM (SELECT *, row_number() OVER (ORDER BY order_ts NULLS LAST, id) - 1 AS place FROM dds_deliveries)
GROUP BY page_offset
