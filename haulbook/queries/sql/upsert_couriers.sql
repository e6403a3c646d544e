-- uses: listed_couriers
SELECT coalesce(held.courier_id, sent.courier_id) AS courier_id,
       if(sent.courier_id IS NULL, held.couriers_name, sent.couriers_name) AS couriers_name,
       held.couriers_name AS previous_name,
       CASE WHEN held.courier_id IS NULL THEN 'inserted'
            WHEN sent.courier_id IS NULL THEN 'kept'
            WHEN held.couriers_name IS DISTINCT FROM sent.couriers_name THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM dds_couriers AS held FULL JOIN listed_couriers AS sent ON held.courier_id = sent.courier_id
