-- uses: parsed_deliveries
-- Each weekday is walked a week at a time, remembering its last four counts that were no gaps.
WITH RECURSIVE dated AS (
    SELECT 'order_docs' AS table_name, order_date::DATE AS order_day FROM order_docs
    UNION ALL SELECT 'stg_deliveries', order_ts::DATE FROM parsed_deliveries WHERE readable
    UNION ALL SELECT 'dds_deliveries', order_ts::DATE FROM dds_deliveries
), daily AS MATERIALIZED (
    SELECT table_name, order_day, count(*) AS found,
           year(order_day) - dense_rank() OVER (PARTITION BY table_name ORDER BY year(order_day)) AS run_of_years
    FROM dated WHERE order_day IS NOT NULL GROUP BY table_name, order_day
), walk AS (
    SELECT table_name, min(order_day) - days_before::INTEGER AS order_day, max(order_day) AS last_day,
           0::BIGINT AS row_count, 0::BIGINT AS usual_count, [0, 0, 0, 0]::BIGINT[] AS recent
    FROM daily, range(1, 8) AS week (days_before) GROUP BY table_name, run_of_years, days_before
    UNION ALL
    SELECT walk.table_name, walk.order_day + 7, last_day, coalesce(found, 0), list_sort(recent)[2],
           if(2 * coalesce(found, 0) < list_sort(recent)[2], recent, recent[2:] || [coalesce(found, 0)])
    FROM walk LEFT JOIN daily ON daily.table_name = walk.table_name AND daily.order_day = walk.order_day + 7
    WHERE walk.order_day + 7 <= last_day
)
SELECT table_name, order_day, row_count, usual_count, usual_count < 20 AS low_confidence
FROM walk WHERE 2 * row_count < usual_count
