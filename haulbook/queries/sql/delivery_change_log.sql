-- uses: parsed_deliveries
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id)::INTEGER AS version_no
    FROM parsed_deliveries WHERE readable
)
SELECT later.id, later.order_id, earlier.id AS previous_id, later.version_no,
       [name FOR name IN [
           if(later.courier_id IS DISTINCT FROM earlier.courier_id, 'courier_id', NULL),
           if(later.order_ts IS DISTINCT FROM earlier.order_ts, 'order_ts', NULL),
           if(later.rate IS DISTINCT FROM earlier.rate, 'rate', NULL),
           if(later.exact_sum IS DISTINCT FROM earlier.exact_sum, 'sum', NULL),
           if(later.exact_tip IS DISTINCT FROM earlier.exact_tip, 'tip_sum', NULL)
       ] IF name IS NOT NULL] AS changed_fields,
       (later.sum_delivery - earlier.sum_delivery)::DECIMAL(16, 2) AS amount_change,
       (later.tip_sum - earlier.tip_sum)::DECIMAL(16, 2) AS tip_change
FROM versions AS later
JOIN versions AS earlier ON earlier.order_id = later.order_id AND earlier.version_no + 1 = later.version_no
