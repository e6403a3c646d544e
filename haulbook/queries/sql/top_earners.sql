-- uses: courier_rewards
SELECT settlement_year, settlement_month,
       row_number() OVER (PARTITION BY order_month ORDER BY reward DESC, courier_id)::INTEGER AS place,
       courier_id, courier_name, reward
FROM courier_rewards WHERE reward IS NOT NULL
QUALIFY place <= 10
