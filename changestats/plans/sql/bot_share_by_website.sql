SELECT website, hour AS hour_start, count(*) FILTER (label = 'bot') AS bot_count,
       count(*) FILTER (label = 'non-bot') AS non_bot_count, count(*) FILTER (label = 'parse-error') AS error_count,
       bot_count / nullif(bot_count + non_bot_count, 0) AS bot_share
FROM changes
GROUP BY website, hour
