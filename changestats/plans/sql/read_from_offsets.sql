SELECT DISTINCT topic, partition_id, record_offset, record_key, payload
FROM consumer_groups JOIN records USING (topic) LEFT JOIN latest_commits USING (group_name, topic, partition_id)
WHERE CASE WHEN next_offset IS NOT NULL THEN record_offset >= next_offset
           WHEN reset_policy = 'earliest' THEN true
           ELSE arrived_at >= timezone('UTC', started_at) END
