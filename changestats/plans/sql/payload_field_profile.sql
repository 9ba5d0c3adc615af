WITH RECURSIVE nested AS (
    SELECT payload, field_name AS field_path, val FROM top_fields
    UNION ALL
    SELECT payload, field_path || '.' || name, list_reverse(json_extract(val, '$.*'))[list_position(list_reverse(json_keys(val)), name)]
    FROM (SELECT *, unnest(list_distinct(json_keys(val))) AS name FROM nested)
)
SELECT field_path,
       CASE WHEN json_type(val) = 'VARCHAR' THEN 'string' WHEN json_type(val) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(val)) END AS json_type,
       count(DISTINCT arrival) AS record_count, min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM records JOIN nested USING (payload)
GROUP BY ALL
