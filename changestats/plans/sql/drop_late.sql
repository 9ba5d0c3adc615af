SELECT topic, partition_id, record_offset, record_ts FROM changes WHERE NOT late_for_ten_seconds
