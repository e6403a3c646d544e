WITH tipped AS (
    SELECT id, courier_id, date_trunc('month', order_ts)::DATE AS order_month, sum_delivery, tip_sum,
           10000 * (tip_sum * 100)::BIGINT // (sum_delivery * 100)::BIGINT AS tip_bp
    FROM dds_deliveries WHERE order_ts IS NOT NULL AND sum_delivery > 0 AND tip_sum > 0
), quartiles AS (
    SELECT order_month, sorted[ceil(len(sorted) / 4)::BIGINT] AS q1, sorted[ceil(3 * len(sorted) / 4)::BIGINT] AS q3
    FROM (SELECT order_month, list(tip_bp ORDER BY tip_bp) AS sorted FROM tipped GROUP BY ALL)
)
SELECT tipped.*, q3 + 3 * (q3 - q1) AS limit_bp FROM tipped JOIN quartiles USING (order_month) WHERE tip_bp > limit_bp
