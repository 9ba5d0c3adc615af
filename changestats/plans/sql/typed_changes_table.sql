SELECT DISTINCT topic, partition_id, record_offset, record_ts::DATE AS record_date, change_id, server_name, change_type,
       title, user_name, is_bot, namespace_id, old_length, new_length, event_ts
FROM changes
WHERE is_object
