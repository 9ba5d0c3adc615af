SELECT user_name, count(*) AS change_count, count(*) FILTER (is_bot) AS bot_changes,
       count(DISTINCT server_name) AS website_count, min(record_ts) AS first_ts, max(record_ts) AS last_ts,
       sum(if(new_length BETWEEN 0 AND 2147483647, new_length, 0)
           - if(old_length BETWEEN 0 AND 2147483647, old_length, 0))::BIGINT AS net_bytes
FROM latest_changes
WHERE user_name IS NOT NULL
GROUP BY ALL
