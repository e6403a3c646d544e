-- uses: priced_deliveries, pay_bands
-- The numbers of ratings are found by trying one count after another.
WITH couriers AS (
    SELECT DISTINCT courier_id, tier, coalesce(points, 0) AS points, ratings, low, high
    FROM priced_deliveries JOIN pay_bands USING (tier)
), steps AS (
    SELECT *, list_min([n FOR n IN range(1, 100 * ratings + 2) IF points + 5 * n >= high * (ratings + n)]) AS up,
           list_min([n FOR n IN range(1, 100 * ratings + 2) IF points < low * (ratings + n)]) AS down
    FROM couriers
)
SELECT courier_id, steps.ratings AS rated_count, steps.tier, up AS ratings_to_rise,
       round(sum(greatest(sum_delivery * above.pay_share, above.pay_floor)) - sum(pay), 2)::DECIMAL(24, 2) AS gain_on_rise,
       down AS ratings_to_fall,
       round(sum(pay) - sum(greatest(sum_delivery * below.pay_share, below.pay_floor)), 2)::DECIMAL(24, 2) AS loss_on_fall
FROM steps JOIN priced_deliveries USING (courier_id)
LEFT JOIN pay_bands AS above ON steps.points + 5 * up >= above.low * (steps.ratings + up)
    AND coalesce(steps.points + 5 * up < above.high * (steps.ratings + up), true)
LEFT JOIN pay_bands AS below ON steps.points < below.high * (steps.ratings + down)
    AND coalesce(steps.points >= below.low * (steps.ratings + down), true)
GROUP BY ALL
