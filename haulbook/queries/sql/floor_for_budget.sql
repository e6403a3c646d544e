-- uses: priced_deliveries
-- Bisects on the floor in cents: `low` is always affordable and `high` never is.
WITH RECURSIVE bases AS (
    SELECT coalesce(order_month, 'infinity') AS period, settlement_year, settlement_month, pay,
           coalesce(base, 0)::DECIMAL(30, 4) AS base
    FROM priced_deliveries
), bounds AS (
    SELECT period, 0::BIGINT AS low, (max(pay) * 100 + 2)::BIGINT AS high FROM bases GROUP BY period
    UNION ALL
    SELECT period, if(affordable, middle, low), if(affordable, high, middle)
    FROM (
        SELECT period, low, high, (low + high) // 2 AS middle,
               sum(greatest(base, (low + high) // 2 * 0.01)) <= sum(pay) AS affordable
        FROM bounds JOIN bases USING (period)
        WHERE high > low + 1
        GROUP BY period, low, high
    )
)
SELECT settlement_year, settlement_month, sum(pay)::DECIMAL(24, 4) AS budget,
       (low * 0.01)::DECIMAL(14, 2) AS single_floor,
       sum(greatest(base, low * 0.01))::DECIMAL(24, 4) AS cost_at_floor,
       count(*) FILTER (base < low * 0.01) AS floored_rows
FROM bases JOIN bounds USING (period)
WHERE high = low + 1
GROUP BY settlement_year, settlement_month, low
