SELECT id, format(
    '{{"order_id":{},"order_ts":{},"courier_id":{},"rate":{},"sum":{},"tip_sum":{}}}',
    coalesce(to_json(order_id)::VARCHAR, 'null'),
    coalesce(strftime(order_ts, '"%Y-%m-%d %H:%M:%S"'), 'null'),
    coalesce(to_json(courier_id)::VARCHAR, 'null'),
    coalesce(rate::VARCHAR, 'null'),
    coalesce(sum_delivery::VARCHAR, 'null'),
    coalesce(tip_sum::VARCHAR, 'null')
) AS payload
FROM dds_deliveries
