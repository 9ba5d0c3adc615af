SELECT concat_ws('_', topic, partition_id, record_offset) AS doc_id, payload FROM records WHERE payload IS NOT NULL
