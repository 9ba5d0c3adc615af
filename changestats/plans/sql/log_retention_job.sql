WITH judged AS (
    SELECT topic, partition_id, record_offset,
           arrived_at < (SELECT max(arrived_at) FROM records) - INTERVAL 4 HOUR AS is_expired,
           bool_or(CASE WHEN next_offset IS NOT NULL THEN record_offset >= next_offset
                        WHEN reset_policy = 'earliest' THEN true
                        ELSE arrived_at >= timezone('UTC', started_at) END) AS is_needed
    FROM records LEFT JOIN consumer_groups USING (topic) LEFT JOIN latest_commits USING (group_name, topic, partition_id)
    GROUP BY topic, partition_id, record_offset, arrived_at
),
starts AS (
    SELECT topic, partition_id,
           coalesce(min(record_offset) FILTER (is_needed OR NOT is_expired), max(record_offset) + 1) AS start_offset
    FROM judged GROUP BY ALL
)
SELECT topic, partition_id, start_offset, count(*) FILTER (record_offset < start_offset) AS removed_records,
       count(*) FILTER (record_offset >= start_offset) AS kept_records,
       count(*) FILTER (record_offset >= start_offset AND is_expired) AS held_records
FROM judged JOIN starts USING (topic, partition_id)
GROUP BY ALL
