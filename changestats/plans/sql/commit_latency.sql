WITH waits AS (
    SELECT group_name, topic, partition_id, record_offset,
           (epoch_us(min(committed_at) FILTER (next_offset > record_offset)) - epoch_us(arrived_at)) / 1e6 AS seconds,
           CASE WHEN seconds < 0 THEN 0 ELSE seconds END AS wait
    FROM commits LEFT JOIN records USING (topic, partition_id)
    GROUP BY group_name, topic, partition_id, record_offset, arrived_at
)
SELECT group_name, topic, partition_id, count(wait) AS covered_records, count(record_offset) - count(wait) AS pending_records,
       avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM waits
GROUP BY ALL
