SELECT commit_id, group_name, c.topic, c.partition_id, committed_at, max(record_offset) + 1 AS end_offset,
       end_offset - next_offset AS offset_lag
FROM commits c
LEFT JOIN records r ON r.topic = c.topic AND r.partition_id = c.partition_id AND r.arrived_at <= c.committed_at
GROUP BY commit_id, group_name, c.topic, c.partition_id, committed_at, next_offset
