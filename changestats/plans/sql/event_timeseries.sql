SELECT ten_seconds AS window_start, ten_seconds + INTERVAL 10 SECOND AS window_end, count(*) AS event_count
FROM deliveries
GROUP BY ALL
