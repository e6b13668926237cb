(SELECT DISTINCT ON (user_id) user_id, user_type,
        CASE WHEN u.signup_date SIMILAR TO '\d{4}-\d\d-\d\d' AND u.signup_date >= '0001'
             THEN try_cast(u.signup_date AS DATE) END AS signup_date,
        updated_at
 FROM user_updates u ORDER BY updated_at DESC, update_id DESC)
UNION ALL
SELECT *, NULL FROM accounts ANTI JOIN user_updates USING (user_id)
