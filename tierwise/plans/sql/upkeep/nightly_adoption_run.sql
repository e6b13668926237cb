WITH nights AS (SELECT DISTINCT exported_at::DATE AS run_date FROM event_batches),
known_pairs AS (
    SELECT run_date, user_id, feature, count(*) AS n,
           n >= 25 AND count(DISTINCT week_start) >= 5 AS is_power
    FROM nights JOIN delivered_uses ON NOT from_batch OR export_date <= run_date
    GROUP BY run_date, user_id, feature
),
known_types AS (
    SELECT DISTINCT ON (run_date, user_id) run_date, user_id, user_type = 'trial' AS is_trial
    FROM nights
    JOIN (FROM user_updates UNION ALL BY NAME SELECT user_id, user_type FROM accounts)
      ON updated_at IS NULL OR updated_at::DATE <= run_date
    ORDER BY updated_at DESC NULLS LAST, update_id DESC
)
SELECT run_date, feature, sum(n)::BIGINT AS total_uses, count(*) AS total_ever_used,
       count(*) FILTER (is_power) AS reached_power_user,
       count(*) FILTER (is_trial) AS trial_users_total,
       count(*) FILTER (is_trial AND is_power) AS trial_power_users
FROM known_pairs LEFT JOIN known_types USING (run_date, user_id)
GROUP BY ALL
