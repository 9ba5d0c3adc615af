WITH sent AS (
    SELECT minute AS window_start, count(*) AS n, count(*) FILTER (date_trunc('minute', event_ts) = minute) AS same,
           count(*) FILTER (event_ts IS NULL) AS without_time
    FROM changes GROUP BY minute
),
made AS (SELECT date_trunc('minute', event_ts) AS window_start, count(*) AS n FROM changes WHERE event_ts IS NOT NULL GROUP BY ALL)
SELECT window_start, coalesce(sent.n, 0) AS by_record_time, coalesce(made.n, 0) AS by_event_time,
       coalesce(same, 0) AS in_both, coalesce(without_time, 0) AS untimed
FROM sent FULL JOIN made USING (window_start)
