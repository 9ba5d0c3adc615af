WITH keyed AS (
    SELECT *, row_number() OVER in_order AS place, lag(partition_id) OVER in_order AS previous_partition
    FROM (SELECT DISTINCT * FROM app_records WHERE key_bytes IS NOT NULL)
    WINDOW in_order AS (PARTITION BY topic, key_bytes ORDER BY arrived_at, partition_id, record_offset)
)
SELECT topic, hex(key_bytes) AS key_hex, count(*) AS record_count, count(DISTINCT partition_id) AS partition_count,
       count(*) FILTER (partition_id <> previous_partition) AS switches, arg_max(partition_id, place) AS last_partition
FROM keyed
GROUP BY ALL
HAVING partition_count > 1
