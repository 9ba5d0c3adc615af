SELECT group_name, doc_id, arg_max(payload, arrival) AS payload
FROM consumer_groups JOIN changes USING (topic)
WHERE reset_policy IS DISTINCT FROM 'earliest' AND arrived_at >= timezone('UTC', started_at) AND doc_id IS NOT NULL
GROUP BY ALL
