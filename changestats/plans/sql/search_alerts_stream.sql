WITH searches AS (
    SELECT search_id, [lower(term) FOR term IN regexp_extract_all(search_text, '[\p{L}\p{Nd}]+')] AS wanted
    FROM saved_searches
),
texts AS (
    SELECT payload, [lower(term) FOR term IN regexp_extract_all(string_agg(val ->> '$', ' '), '[\p{L}\p{Nd}]+')] AS terms
    FROM top_fields WHERE field_name IN ('title', 'comment') AND json_type = 'string' GROUP BY payload
)
SELECT search_id, doc_id, topic, partition_id, record_offset, arrived_at
FROM changes JOIN texts USING (payload) JOIN searches ON len(wanted) > 0 AND list_has_all(terms, wanted)
WHERE doc_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_id, doc_id ORDER BY arrival) = 1
