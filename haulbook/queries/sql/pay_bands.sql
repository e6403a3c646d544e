-- The tariff in force. A band takes the mean ratings from `low` up to, but not including, `high`.
SELECT tier, low, high, pay_share::DECIMAL(3, 2) AS pay_share, pay_floor::DECIMAL(14, 2) AS pay_floor
FROM (VALUES
    (1, NULL, 4.0, 0.05, 100),
    (2, 4.0, 4.5, 0.07, 150),
    (3, 4.5, 4.9, 0.08, 175),
    (4, 4.9, NULL, 0.10, 200)
) AS bands (tier, low, high, pay_share, pay_floor)
