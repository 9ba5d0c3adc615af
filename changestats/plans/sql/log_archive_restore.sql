SELECT topic, partition_id, record_offset, record_ts, arrived_at, record_key, payload FROM records
