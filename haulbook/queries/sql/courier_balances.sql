-- uses: pay_bands
WITH booked AS (
    SELECT *, date_trunc('month', coalesce(order_ts, max(order_ts) OVER (PARTITION BY courier_id))) AS booked_in
    FROM dds_deliveries WHERE courier_id IS NOT NULL
), so_far AS (
    SELECT *, sum(rate) OVER peers AS points, count(rate) OVER peers AS ratings
    FROM (SELECT DISTINCT courier_id, booked_in AS order_month FROM booked) JOIN booked USING (courier_id)
    WHERE coalesce(booked_in <= order_month, true)
    WINDOW peers AS (PARTITION BY courier_id, order_month)
), owed AS (
    SELECT courier_id, order_month, pay_share,
           round(sum(greatest(sum_delivery * pay_share, pay_floor)) + coalesce(sum(tip_sum), 0) * 0.95, 2) AS owed_to_date
    FROM so_far JOIN pay_bands ON if(
        ratings = 0, high IS NULL, coalesce(points >= low * ratings, true) AND coalesce(points < high * ratings, true)
    )
    GROUP BY ALL
), paid AS (
    SELECT *, greatest(max(owed_to_date) OVER (PARTITION BY courier_id ORDER BY order_month), 0) AS paid_to_date
    FROM owed
)
SELECT courier_id, year(order_month)::INTEGER AS settlement_year, month(order_month)::INTEGER AS settlement_month,
       pay_share, owed_to_date::DECIMAL(24, 2) AS owed_to_date,
       (paid_to_date - lag(paid_to_date, 1, 0) OVER months)::DECIMAL(24, 2) AS transfer,
       (paid_to_date - owed_to_date)::DECIMAL(24, 2) AS overpaid
FROM paid WINDOW months AS (PARTITION BY courier_id ORDER BY order_month)
