SELECT doc_id, topic, partition_id, record_offset, record_ts, payload
FROM changes
WHERE doc_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY arrival) = 1
