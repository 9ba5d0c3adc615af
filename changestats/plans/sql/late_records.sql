SELECT DISTINCT topic, partition_id, record_offset, record_ts, stream_time, late_for_minute
FROM changes
WHERE late_for_ten_seconds
