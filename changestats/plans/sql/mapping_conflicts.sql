SELECT topic, partition_id, record_offset, field_name,
       first_value(json_type) OVER (PARTITION BY field_name ORDER BY arrival) AS mapped_type, json_type AS found_type
FROM records JOIN top_fields USING (payload)
WHERE json_type <> 'null'
QUALIFY mapped_type <> found_type
