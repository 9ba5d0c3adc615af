SELECT log_name, topic, partition_id, count(*) AS deliveries, count(DISTINCT record_offset) AS record_count,
       min(record_offset) AS min_offset, max(record_offset) AS max_offset,
       timezone('UTC', min(record_ts)) AS min_ts, timezone('UTC', max(record_ts)) AS max_ts
FROM (
    SELECT 'change_records' AS log_name, * FROM change_records
    UNION ALL BY NAME
    SELECT 'app_records' AS log_name, * FROM app_records
)
GROUP BY ALL
