WITH rewinds AS (
    SELECT commit_id, group_name, topic, partition_id,
           lag(next_offset) OVER (PARTITION BY group_name, topic, partition_id ORDER BY committed_at, commit_id) AS from_offset,
           next_offset AS to_offset
    FROM commits
    QUALIFY to_offset < from_offset
)
SELECT *, (SELECT count(*) FROM records r
           WHERE r.topic = w.topic AND r.partition_id = w.partition_id
             AND record_offset >= to_offset AND record_offset < from_offset) AS replayed_records
FROM rewinds w
