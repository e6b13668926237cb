WITH rules (rule_set, occasional_uses, regular_uses, regular_weeks, power_uses, power_weeks) AS (
    VALUES ('standard', 3, 10, 3, 25, 5), ('loose', 2, 6, 2, 15, 3), ('strict', 5, 20, 4, 50, 8)
),
judged AS (
    SELECT rule_set, feature, tier_rank AS standard_rank,
           2 - (total_uses < occasional_uses)::INT
             + (total_uses BETWEEN regular_uses AND power_uses - 1
                AND active_weeks >= regular_weeks)::INT
             + 2 * (total_uses >= power_uses AND active_weeks >= power_weeks)::INT AS own_rank
    FROM pairs, rules
)
SELECT rule_set, feature, count(*) FILTER (own_rank = 1) AS first_use_users,
       count(*) FILTER (own_rank = 2) AS occasional_users,
       count(*) FILTER (own_rank = 3) AS regular_users,
       count(*) FILTER (own_rank = 4) AS power_users,
       count(*) FILTER (own_rank <> standard_rank) AS changed_users
FROM judged GROUP BY ALL
