WITH overwrites AS (
    SELECT doc_id, arrival, payload, lag(payload) OVER (PARTITION BY doc_id ORDER BY arrival) AS replaced
    FROM changes WHERE doc_id IS NOT NULL
    QUALIFY payload <> replaced
),
comparable AS (
    SELECT payload, field_name,
           CASE WHEN json_type = 'number' THEN val::DOUBLE::VARCHAR ELSE json_normalize(val)::VARCHAR END AS val
    FROM top_fields
),
compared AS (
    SELECT doc_id, field_name,
           CASE WHEN old_val IS NULL THEN 'added' WHEN new_val IS NULL THEN 'removed'
                WHEN old_val <> new_val THEN 'changed' END AS change_kind
    FROM (SELECT doc_id, arrival, field_name, val AS old_val FROM overwrites JOIN comparable c ON c.payload = replaced)
    FULL JOIN (SELECT doc_id, arrival, field_name, val AS new_val FROM overwrites JOIN comparable USING (payload))
        USING (doc_id, arrival, field_name)
)
SELECT field_name, change_kind, count(*) AS overwrites, count(DISTINCT doc_id) AS document_count
FROM compared
WHERE change_kind IS NOT NULL
GROUP BY ALL
