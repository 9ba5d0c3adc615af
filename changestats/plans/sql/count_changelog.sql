SELECT label, time_bucket(INTERVAL 30 SECOND, arrived_at) + INTERVAL 30 SECOND AS interval_end, count(*) AS added,
       (sum(added) OVER (PARTITION BY label ORDER BY interval_end))::BIGINT AS running_count
FROM changes
GROUP BY label, interval_end
