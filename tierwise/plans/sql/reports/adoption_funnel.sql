WITH counts AS (
    SELECT feature, count(*) AS everyone, count(*) FILTER (tier_rank > 1) AS occasional,
           count(*) FILTER (tier_rank > 2) AS regular, count(*) FILTER (tier_rank > 3) AS power,
           count(*) FILTER (user_type = 'trial') AS trial,
           count(*) FILTER (user_type = 'trial' AND tier_rank > 3) AS trial_power,
           sum(total_uses) FILTER (adoption_tier = 'power_user') AS power_uses,
           sum(total_uses) FILTER (adoption_tier = 'regular') AS regular_uses,
           max(total_uses) AS peak, round(1000 * power / everyone) / 10 AS rate
    FROM pairs GROUP BY feature
)
SELECT feature, everyone AS total_ever_used, occasional AS reached_occasional,
       regular AS reached_regular, power AS reached_power_user,
       round(1000 * occasional / everyone) / 10 AS pct_to_occasional,
       round(1000 * regular / everyone) / 10 AS pct_to_regular,
       rate AS pct_to_power_user,
       round(1000 * regular / nullif(occasional, 0)) / 10 AS occasional_to_regular_pct,
       round(1000 * power / nullif(regular, 0)) / 10 AS regular_to_power_pct,
       trial AS trial_users_total, trial_power AS trial_power_users,
       round(1000 * trial_power / nullif(trial, 0)) / 10 AS trial_to_power_pct,
       round(10 * power_uses / power) / 10 AS avg_uses_power_user,
       round(10 * regular_uses / (regular - power)) / 10 AS avg_uses_regular,
       peak AS max_uses_any_user,
       (SELECT count(DISTINCT o.rate) FROM counts o WHERE o.rate >= c.rate) AS power_user_rank
FROM counts c
