WITH loads AS (
    SELECT topic, date_trunc('hour', timezone('UTC', arrived_at)) AS hour_start, partition_id, count(*) AS n,
           sum(coalesce(octet_length(key_bytes), 0) + coalesce(octet_length(value_bytes), 0)) AS bytes
    FROM (SELECT DISTINCT * FROM app_records)
    GROUP BY ALL
)
SELECT topic, hour_start, sum(n)::BIGINT AS record_count, sum(bytes)::BIGINT AS byte_count,
       first(partition_id ORDER BY n DESC, partition_id) AS busiest_partition,
       max(n) / (sum(n) / (SELECT count(DISTINCT partition_id) FROM app_records a WHERE a.topic = loads.topic)) AS imbalance
FROM loads
GROUP BY topic, hour_start
