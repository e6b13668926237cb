WITH rates AS (
    SELECT feature, count(*) AS n, count(*) FILTER (tier_rank > 3) AS k, k / n AS p,
           1.959963984540054::DOUBLE AS z, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM pairs GROUP BY feature
)
SELECT feature, n AS total_ever_used, k AS reached_power_user,
       round(1000 * k / n) / 10 AS pct_to_power_user,
       abs(round(1000 * (p + z * z / (2 * n) - margin) / (1 + z * z / n))) / 10 AS pct_low,
       round(1000 * (p + z * z / (2 * n) + margin) / (1 + z * z / n)) / 10 AS pct_high
FROM rates
