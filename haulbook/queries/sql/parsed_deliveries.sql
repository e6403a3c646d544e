-- Every raw delivery with its typed values, and whether it is readable and valid.
WITH objects AS (
    SELECT id, from_date,
           CASE WHEN json_type(try_cast(workflow_value AS JSON)) = 'OBJECT' THEN workflow_value END AS payload
    FROM stg_deliveries
), texts AS (
    SELECT *, payload ->> 'order_ts' AS time_text, payload ->> 'delivery_ts' AS arrival_text,
           payload ->> 'rate' AS rate_text, payload ->> 'sum' AS sum_text, payload ->> 'tip_sum' AS tip_text,
           '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d' AS time_shape,
           ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS money_shape
    FROM objects
), typed AS (
    SELECT id, from_date, payload ->> 'order_id' AS order_id, payload ->> 'courier_id' AS courier_id,
           if(time_text[:19] SIMILAR TO time_shape, try_cast(time_text[:19] AS TIMESTAMP), NULL) AS order_ts,
           if(arrival_text[:19] SIMILAR TO time_shape, try_cast(arrival_text[:19] AS TIMESTAMP), NULL) AS delivery_ts,
           if(rate_text SIMILAR TO ' *[+-]?\d+ *', try_cast(rate_text AS INTEGER), NULL) AS rate,
           if(sum_text SIMILAR TO money_shape, try_cast(sum_text AS DECIMAL(38, 20)), NULL) AS exact_sum,
           if(tip_text SIMILAR TO money_shape, try_cast(tip_text AS DECIMAL(38, 20)), NULL) AS exact_tip,
           try_cast(round(exact_sum, 2) AS DECIMAL(14, 2)) AS sum_delivery,
           try_cast(round(exact_tip, 2) AS DECIMAL(14, 2)) AS tip_sum,
           [name FOR name IN [
               if(payload IS NULL, 'payload', NULL),
               if(time_text IS NOT NULL AND order_ts IS NULL, 'order_ts', NULL),
               if(rate_text IS NOT NULL AND rate IS NULL, 'rate', NULL),
               if(sum_text IS NOT NULL AND sum_delivery IS NULL, 'sum', NULL),
               if(tip_text IS NOT NULL AND tip_sum IS NULL, 'tip_sum', NULL)
           ] IF name IS NOT NULL] AS bad_fields
    FROM texts
)
SELECT *, len(bad_fields) = 0 AS readable,
       readable AND coalesce(sum_delivery > 0 AND tip_sum >= 0 AND rate BETWEEN 0 AND 5, true) AS is_valid
FROM typed
