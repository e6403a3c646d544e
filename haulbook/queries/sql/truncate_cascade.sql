SELECT truncated, table_name, rows_before,
       if(table_name IN (truncated, 'dds_deliveries'), 0, rows_before) AS rows_after, column_count
FROM (
    SELECT unnest(['dds_couriers', 'dds_deliveries']) AS truncated, *
    FROM (
        SELECT 'dds_couriers' AS table_name, count(*) AS rows_before, 2 AS column_count FROM dds_couriers
        UNION ALL SELECT 'dds_deliveries', count(*), 9 FROM dds_deliveries
        UNION ALL SELECT 'stg_couriers', count(*), 2 FROM stg_couriers
    )
)
