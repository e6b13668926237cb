WITH flagged AS (
    SELECT *, feature IS DISTINCT FROM lag(feature) OVER in_time AS moves,
           coalesce(event_time > lag(event_time) OVER in_time + INTERVAL 1800 SECOND, true) AS opens
    FROM (SELECT DISTINCT user_id, feature, event_time FROM uses)
    WINDOW in_time AS (PARTITION BY user_id ORDER BY event_time, feature)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time, feature) AS n
    FROM flagged WHERE opens OR moves
),
sessions AS (
    SELECT user_id, list(feature ORDER BY event_time, feature) AS stops
    FROM numbered GROUP BY user_id, n
)
SELECT stops[head:head + more] AS path, count(*) AS occurrences,
       count(DISTINCT user_id) AS user_count, count(*) FILTER (head = 1) AS entries,
       count(*) FILTER (head + more = len(stops)) AS exits
FROM (SELECT *, generate_subscripts(stops, 1) AS head FROM sessions), range(3) lengths (more)
WHERE head + more <= len(stops)
GROUP BY path
