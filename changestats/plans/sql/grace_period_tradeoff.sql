WITH choices AS (
    SELECT window_seconds, unnest([0, 1, 10, 60, 600, 3600]) AS grace_seconds FROM (SELECT unnest([10, 60]) AS window_seconds)
),
windowed AS (
    SELECT stream_time, unnest([10, 60]) AS window_seconds, unnest([ten_seconds, minute]) AS window_start FROM deliveries
),
judged AS (
    SELECT *, window_start + to_seconds(window_seconds + grace_seconds) <= stream_time AS is_dropped
    FROM choices LEFT JOIN windowed USING (window_seconds)
)
SELECT window_seconds, grace_seconds,
       count(*) FILTER (is_dropped) AS dropped_rows,
       count(window_start) FILTER (is_dropped IS NOT TRUE) AS kept_rows,
       count(DISTINCT window_start) FILTER (is_dropped) AS affected_windows
FROM judged
GROUP BY ALL
