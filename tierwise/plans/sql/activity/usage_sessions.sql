WITH starts AS (
    SELECT user_id, event_time AS session_start FROM uses
    QUALIFY (event_time <= lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                           + INTERVAL 1800 SECOND) IS NOT TRUE
)
SELECT u.user_id, session_start, max(event_time) AS session_end, count(*) AS session_uses,
       count(DISTINCT feature) AS features_used
FROM uses u ASOF JOIN starts s ON u.user_id = s.user_id AND event_time >= session_start
GROUP BY ALL
