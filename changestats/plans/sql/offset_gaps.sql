SELECT topic, partition_id, lag(record_offset) OVER in_order + 1 AS first_missing, record_offset - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_count
FROM records
WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY record_offset)
QUALIFY missing_count > 0
