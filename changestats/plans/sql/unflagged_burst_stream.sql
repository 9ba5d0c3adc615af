SELECT user_name, minute AS window_start, count(DISTINCT doc_id) AS change_count
FROM changes
WHERE user_name IS NOT NULL AND NOT is_bot
GROUP BY ALL
HAVING change_count >= 5
