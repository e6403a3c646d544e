-- uses: priced_deliveries
SELECT settlement_year, settlement_month, pay_share, count(*) AS row_count,
       count(*) FILTER (pay > coalesce(base, 0)) AS floored_rows,
       round(sum(pay), 2)::DECIMAL(24, 2) AS pay_sum,
       round(sum(pay - coalesce(base, 0)), 2)::DECIMAL(24, 2) AS topup_sum
FROM priced_deliveries GROUP BY ALL
