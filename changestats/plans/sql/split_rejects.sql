SELECT DISTINCT topic, partition_id, record_offset,
       CASE WHEN coalesce(payload, '') = '' THEN 'no_payload' WHEN is_object IS NULL THEN 'not_object'
            WHEN id IS NULL THEN 'missing_id' ELSE 'unusable_id' END AS reason,
       payload
FROM changes LEFT JOIN known_fields USING (payload)
WHERE doc_id IS NULL
