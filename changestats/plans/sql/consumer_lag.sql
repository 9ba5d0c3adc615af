SELECT group_name, topic, partition_id, max(record_offset) + 1 AS end_offset, next_offset,
       end_offset - next_offset AS offset_lag,
       sum((record_offset >= next_offset)::INTEGER)::BIGINT AS unread_records,
       min(arrived_at) FILTER (record_offset >= next_offset) AS oldest_unread_at
FROM consumer_groups JOIN records USING (topic) LEFT JOIN latest_commits USING (group_name, topic, partition_id)
GROUP BY group_name, topic, partition_id, next_offset
