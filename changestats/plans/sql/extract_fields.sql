SELECT DISTINCT topic, partition_id, record_offset, label, website, doc_id FROM changes
