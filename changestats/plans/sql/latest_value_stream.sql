SELECT topic, hex(key_bytes) AS key_hex, hex(value_bytes) AS value_hex, partition_id, record_offset
FROM app_records
WHERE key_bytes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, key_bytes ORDER BY arrived_at DESC, partition_id DESC, record_offset DESC) = 1
    AND value_bytes IS NOT NULL
