-- uses: parsed_deliveries, courier_objects, restaurant_objects, check_primary_key, check_foreign_key
SELECT rule_name, violations::BIGINT AS violations, sum(violations) OVER () = 0 AS published
FROM (VALUES
    ('restaurant_json', (SELECT count(*) FROM stg_restaurants ANTI JOIN restaurant_objects USING (id))),
    ('courier_json', (SELECT count(*) FROM stg_couriers ANTI JOIN courier_objects USING (id))),
    ('courier_key_null', (SELECT count(*) FROM courier_objects WHERE courier_id IS NULL)),
    ('courier_key_repeated', (SELECT count(*) FROM courier_objects SEMI JOIN check_primary_key USING (courier_id))),
    ('delivery_unreadable', (SELECT count(*) FROM parsed_deliveries WHERE NOT readable)),
    ('amount_positive', (SELECT count(*) FROM parsed_deliveries WHERE readable AND sum_delivery <= 0)),
    ('tip_non_negative', (SELECT count(*) FROM parsed_deliveries WHERE readable AND tip_sum < 0)),
    ('rating_range', (SELECT count(*) FROM parsed_deliveries WHERE readable AND rate NOT BETWEEN 0 AND 5)),
    ('courier_exists', (SELECT count(*) FROM check_foreign_key))
) AS rules (rule_name, violations)
