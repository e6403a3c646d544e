SELECT DISTINCT courier_id, order_day, count(rate) OVER recent AS rated_30d,
       round(10000 * sum(rate) OVER recent // nullif(count(rate) OVER recent, 0) * 0.0001, 3)::DECIMAL(14, 3)
           AS rate_avg_30d,
       round(10000 * sum(rate) OVER so_far // nullif(count(rate) OVER so_far, 0) * 0.0001, 3)::DECIMAL(14, 3)
           AS rate_avg_to_date
FROM (SELECT *, order_ts::DATE AS order_day FROM dds_deliveries)
WHERE courier_id IS NOT NULL AND order_day IS NOT NULL
WINDOW recent AS (PARTITION BY courier_id ORDER BY order_day RANGE INTERVAL 29 DAYS PRECEDING),
       so_far AS (PARTITION BY courier_id ORDER BY order_day)
