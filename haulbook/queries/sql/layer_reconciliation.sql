-- uses: parsed_deliveries, check_foreign_key
SELECT from_date, count(*) AS raw_rows,
       count(*) FILTER (fate = 'unreadable') AS unreadable_rows,
       count(*) FILTER (fate = 'invalid') AS invalid_rows,
       count(*) FILTER (fate = 'orphan') AS orphan_rows,
       count(*) FILTER (fate = 'repeated') AS repeated_rows,
       count(*) FILTER (fate = 'loaded') AS loaded_rows,
       coalesce(sum(sum_delivery) FILTER (fate = 'loaded'), 0)::DECIMAL(24, 2) AS loaded_amount,
       coalesce(sum(tip_sum) FILTER (fate = 'loaded'), 0)::DECIMAL(24, 2) AS loaded_tips
FROM (
    SELECT *, CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN NOT is_valid THEN 'invalid'
        WHEN id IN (SELECT id FROM check_foreign_key) THEN 'orphan'
        WHEN id > min(id) OVER (PARTITION BY order_id, order_ts, courier_id, rate, exact_sum, exact_tip) THEN 'repeated'
        ELSE 'loaded'
    END AS fate
    FROM parsed_deliveries
)
GROUP BY from_date
