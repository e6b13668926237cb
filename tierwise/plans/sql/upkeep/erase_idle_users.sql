WITH judged AS (
    SELECT *, as_of - max(last_use_date) OVER (PARTITION BY user_id) >= 180 AS erased
    FROM pairs, log_end
)
SELECT feature, adoption_tier,
       count(*) FILTER (NOT erased) AS kept_users,
       sum(if(erased, 0, total_uses))::BIGINT AS kept_uses,
       count(*) FILTER (erased) AS erased_users,
       sum(if(erased, total_uses, 0))::BIGINT AS erased_uses
FROM judged GROUP BY ALL
