WITH starts AS (
    SELECT topic, partition_id, seek_time, min(record_offset) FILTER (record_ts >= seek_time) AS start_offset
    FROM records JOIN (SELECT DISTINCT topic, time_bucket(INTERVAL 15 MINUTE, record_ts) AS seek_time FROM records) USING (topic)
    GROUP BY ALL
)
SELECT topic, partition_id, seek_time, start_offset, count(*) FILTER (record_offset >= start_offset) AS replay_records
FROM starts JOIN records USING (topic, partition_id)
GROUP BY topic, partition_id, seek_time, start_offset
