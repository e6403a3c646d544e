-- uses: parsed_deliveries, listed_couriers
WITH unknown_ids AS (
    SELECT courier_id, count(*) AS row_count, coalesce(sum(sum_delivery), 0)::DECIMAL(24, 2) AS amount_sum
    FROM parsed_deliveries ANTI JOIN listed_couriers USING (courier_id)
    WHERE is_valid AND courier_id IS NOT NULL
    GROUP BY courier_id
)
SELECT unknown_ids.*, count(listed.courier_id) AS match_count,
       if(match_count = 1, min(listed.courier_id), NULL) AS suggested_id
FROM unknown_ids
LEFT JOIN listed_couriers AS listed ON lower(trim(listed.courier_id, ' ')) = lower(trim(unknown_ids.courier_id, ' '))
GROUP BY unknown_ids.courier_id, row_count, amount_sum
