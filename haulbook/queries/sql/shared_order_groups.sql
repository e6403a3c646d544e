WITH RECURSIVE claims AS (
    SELECT * FROM (SELECT DISTINCT order_id, courier_id FROM dds_deliveries)
    WHERE order_id IS NOT NULL AND courier_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY order_id) > 1
), reachable AS (
    SELECT courier_id, courier_id AS peer FROM claims
    UNION
    SELECT reachable.courier_id, theirs.courier_id
    FROM reachable
    JOIN claims AS mine ON mine.courier_id = peer
    JOIN claims AS theirs ON theirs.order_id = mine.order_id
), members AS (
    SELECT * FROM claims JOIN (SELECT courier_id, min(peer) AS group_id FROM reachable GROUP BY ALL) USING (courier_id)
)
SELECT courier_id, group_id, group_size, count(*) AS shared_orders, group_orders
FROM members
JOIN (
    SELECT group_id, count(DISTINCT courier_id) AS group_size, count(DISTINCT order_id) AS group_orders
    FROM members GROUP BY ALL
) USING (group_id)
GROUP BY ALL
