WITH event_checks AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(user_id) AS null_user,
           count(*) - count(feature) AS null_feature,
           count(*) - count(*) FILTER (
               event_time >= '0001' AND event_time
                   = strftime(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
           ) AS bad_time,
           count(*) FILTER (event_type IS DISTINCT FROM 'engagement') AS other_event_type,
           count(feature) FILTER (feature NOT IN (SELECT feature FROM feature_catalog))
               AS unlisted_feature,
           count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM accounts)) AS no_account,
           count(*) - count(DISTINCT (user_id, feature, event_type, event_time)) AS repeated_event
    FROM feature_events
),
account_checks AS (
    SELECT count(*) AS checked_rows,
           count(*) - count(user_id) AS account_null_id,
           count(user_id) - count(DISTINCT user_id) AS account_repeated,
           count(*) - count(*) FILTER (user_type IN ('trial', 'paid', 'enterprise'))
               AS account_bad_type,
           count(*) - count(try_cast(signup_date AS DATE)) FILTER (
               signup_date SIMILAR TO '\d{4}-\d\d-\d\d' AND signup_date >= '0001'
           ) AS account_bad_date
    FROM app_users
)
SELECT check_name, checked_rows, failing_rows
FROM (
    UNPIVOT (FROM event_checks UNION ALL BY NAME FROM account_checks)
    ON COLUMNS(* EXCLUDE (checked_rows)) INTO NAME check_name VALUE failing_rows
)
