WITH outages AS (
    SELECT lag(ten_seconds) OVER (ORDER BY ten_seconds) + INTERVAL 10 SECOND AS outage_start, ten_seconds AS outage_end,
           date_diff('second', outage_start, outage_end) AS silent_seconds
    FROM deliveries
    QUALIFY silent_seconds >= 60
)
SELECT *,
       (SELECT count(*) FROM deliveries WHERE record_ts >= outage_start - INTERVAL 1 MINUTE AND record_ts < outage_start) AS rows_before,
       (SELECT count(*) FROM deliveries WHERE record_ts >= outage_end AND record_ts < outage_end + INTERVAL 1 MINUTE) AS rows_after
FROM outages
