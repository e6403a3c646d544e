-- uses: stored_payloads, parsed_deliveries, courier_objects, restaurant_objects, check_foreign_key
WITH verdicts AS (
    SELECT 'deliveries' AS feed, id, CASE
        WHEN NOT readable THEN 'delivery_unreadable'
        WHEN sum_delivery <= 0 THEN 'amount_positive'
        WHEN tip_sum < 0 THEN 'tip_non_negative'
        WHEN rate NOT BETWEEN 0 AND 5 THEN 'rating_range'
        WHEN id IN (SELECT id FROM check_foreign_key) THEN 'courier_exists'
    END AS reason
    FROM parsed_deliveries
    UNION ALL SELECT 'couriers', id, 'courier_json' FROM stg_couriers ANTI JOIN courier_objects USING (id)
    UNION ALL SELECT 'couriers', id, 'courier_key_null' FROM courier_objects WHERE courier_id IS NULL
    UNION ALL SELECT 'restaurants', id, 'restaurant_json' FROM stg_restaurants ANTI JOIN restaurant_objects USING (id)
)
SELECT feed, id, reason, workflow_value FROM verdicts JOIN stored_payloads USING (feed, id) WHERE reason IS NOT NULL
