-- uses: parsed_deliveries
SELECT id, 'amount_positive' AS rule_name, order_id, sum_delivery AS bad_value
FROM parsed_deliveries WHERE readable AND sum_delivery <= 0
UNION ALL
SELECT id, 'tip_non_negative', order_id, tip_sum
FROM parsed_deliveries WHERE readable AND tip_sum < 0
UNION ALL
SELECT id, 'rating_range', order_id, rate::DECIMAL(14, 2)
FROM parsed_deliveries WHERE readable AND rate NOT BETWEEN 0 AND 5
