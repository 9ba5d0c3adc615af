SELECT website, minute AS window_start, count(*) AS event_count, coalesce(sum(count(*)) OVER half_hour, 0) / 30 AS baseline
FROM changes
GROUP BY website, minute
WINDOW half_hour AS (PARTITION BY website ORDER BY minute RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
QUALIFY event_count >= 5 AND event_count > 4 * baseline AND minute >= (SELECT min(minute) FROM deliveries) + INTERVAL 30 MINUTE
