WITH paused AS (
    SELECT *, record_ts > lag(record_ts) OVER (PARTITION BY user_name ORDER BY record_ts) + INTERVAL 30 MINUTE AS follows_pause
    FROM changes WHERE user_name IS NOT NULL
)
SELECT user_name, min(record_ts) AS session_start, max(record_ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (is_bot) AS bot_count
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_name ORDER BY record_ts) AS session_no FROM paused)
GROUP BY user_name, session_no
