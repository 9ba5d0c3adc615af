WITH windows AS (
    SELECT unnest(range(hour, hour + INTERVAL 1 HOUR, INTERVAL 10 SECOND)) AS window_start
    FROM (SELECT DISTINCT hour FROM deliveries)
)
SELECT window_start, count(ten_seconds) AS event_count,
       sum(event_count) OVER (ORDER BY window_start RANGE INTERVAL 290 SECOND PRECEDING) / 300 AS rate_per_second
FROM windows LEFT JOIN deliveries ON ten_seconds = window_start
GROUP BY window_start
