-- uses: priced_deliveries
SELECT courier_id, count(*) AS row_count, count(rate) AS rated_count,
       round(10000 * sum(rate) // nullif(count(rate), 0) * 0.0001, 3)::DECIMAL(14, 3) AS rate_avg,
       pay_share, minimum AS pay_floor
FROM priced_deliveries GROUP BY ALL
