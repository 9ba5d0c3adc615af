-- Tables that the other statements share. DuckDB computes only those that a statement uses.
WITH
capture_lines AS (
    SELECT capture_id, line, line_no, line_no < len(lines) AS is_ended
    FROM (
        SELECT capture_id, lines, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (
            SELECT capture_id,
                   regexp_split_to_array(regexp_replace(coalesce(raw_text, ''), '^\x{FEFF}', ''), '\r\n|\r|\n') AS lines
            FROM feed_captures
        )
    )
),
-- Each line with the number of the empty line that ends its frame; null in an unended frame.
framed_lines AS (
    SELECT *, min(line_no) FILTER (line = '' AND is_ended) OVER (PARTITION BY capture_id ORDER BY line_no DESC) AS frame_end
    FROM capture_lines
),
feed_messages AS (
    SELECT capture_id, captured_at,
           row_number() OVER (PARTITION BY capture_id ORDER BY frame_end) AS message_no,
           string_agg(regexp_replace(line, '^data(: ?)?', ''), chr(10) ORDER BY line_no) AS payload
    FROM framed_lines JOIN feed_captures USING (capture_id)
    WHERE frame_end IS NOT NULL AND (line = 'data' OR line LIKE 'data:%')
    GROUP BY capture_id, captured_at, frame_end
),
-- Every payload that is a JSON object, once. Text after the object's closing brace is cut off.
object_texts AS (
    SELECT payload, regexp_extract(payload, '(?s)^\s*\{.*\}') AS text
    FROM (
        SELECT payload FROM change_records UNION SELECT payload FROM indexed_documents
        UNION SELECT payload FROM document_requests UNION SELECT payload FROM feed_messages
    )
    WHERE json_valid(text)
),
-- Names and values are listed last first, so that looking up a repeated name finds its last value.
objects AS (
    SELECT payload, list_reverse(json_keys(text)) AS names, list_reverse(json_extract(text, '$.*')) AS vals
    FROM object_texts
),
top_fields AS (
    SELECT payload, field_name, vals[list_position(names, field_name)] AS val,
           CASE json_type(val) WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                WHEN 'DOUBLE' THEN 'number' ELSE lower(json_type(val)) END AS json_type
    FROM (SELECT *, unnest(list_distinct(names)) AS field_name FROM objects)
),
known_fields AS (
    SELECT payload,
           vals[list_position(names, 'bot')] AS bot,
           vals[list_position(names, 'server_name')] AS host,
           vals[list_position(names, 'meta')] AS meta,
           list_reverse(json_extract(meta, '$.*'))[list_position(list_reverse(json_keys(meta)), 'id')] AS id,
           vals[list_position(names, 'type')] AS kind,
           vals[list_position(names, 'title')] AS page,
           vals[list_position(names, 'user')] AS editor,
           vals[list_position(names, 'namespace')] AS namespace,
           vals[list_position(names, 'timestamp')] AS made,
           vals[list_position(names, 'length')] AS size,
           vals[list_position(names, 'revision')] AS revision,
           vals[list_position(names, 'log_type')] AS log_kind,
           vals[list_position(names, 'log_params')] -> 'target' AS target
    FROM objects
),
parsed AS (
    SELECT payload, true AS is_object,
           CASE WHEN bot IS NULL THEN NULL
                WHEN regexp_full_match(bot, 'true|-?[1-9][0-9]*') THEN 'bot'
                WHEN json_type(bot) = 'VARCHAR' AND regexp_full_match(bot ->> '$', '[\x00-\x20]*true[\x00-\x20]*') THEN 'bot'
                ELSE 'non-bot' END AS label,
           CASE WHEN json_type(host) = 'NULL' THEN 'null' WHEN json_type(host) IN ('OBJECT', 'ARRAY') THEN ''
                ELSE host ->> '$' END AS website,
           CASE WHEN json_type(id) NOT IN ('OBJECT', 'ARRAY') THEN nullif(id ->> '$', '') END AS doc_id,
           CASE WHEN json_type(id) = 'VARCHAR' THEN id ->> '$' END AS change_id,
           CASE WHEN json_type(host) = 'VARCHAR' THEN host ->> '$' END AS server_name,
           CASE WHEN json_type(kind) = 'VARCHAR' THEN kind ->> '$' END AS change_type,
           CASE WHEN json_type(page) = 'VARCHAR' THEN page ->> '$' END AS title,
           CASE WHEN json_type(editor) = 'VARCHAR' THEN editor ->> '$' END AS user_name,
           CASE WHEN json_type(log_kind) = 'VARCHAR' THEN log_kind ->> '$' END AS log_type,
           CASE WHEN json_type(target) = 'VARCHAR' THEN target ->> '$' END AS move_target,
           CASE WHEN json_type(bot) = 'BOOLEAN' THEN bot::BOOLEAN END AS is_bot,
           try_cast(regexp_extract(namespace, '^-?[0-9]+$') AS BIGINT) AS namespace_id,
           try_cast(regexp_extract(made, '^-?[0-9]+$') AS BIGINT) AS made_second,
           CASE WHEN made_second BETWEEN 0 AND 4102444800 THEN make_timestamp(made_second * 1000000) END AS event_ts,
           try_cast(regexp_extract(size -> 'old', '^-?[0-9]+$') AS BIGINT) AS old_length,
           try_cast(regexp_extract(size -> 'new', '^-?[0-9]+$') AS BIGINT) AS new_length,
           try_cast(regexp_extract(revision -> 'old', '^-?[0-9]+$') AS BIGINT) AS old_revision,
           try_cast(regexp_extract(revision -> 'new', '^-?[0-9]+$') AS BIGINT) AS new_revision
    FROM known_fields
),
-- Every row of the change log with UTC times, its place in arrival order, its windows and its stream time.
deliveries AS (
    SELECT *,
           dense_rank() OVER by_arrival AS arrival,
           time_bucket(INTERVAL 10 SECOND, record_ts) AS ten_seconds,
           date_trunc('minute', record_ts) AS minute,
           date_trunc('hour', record_ts) AS hour,
           max(record_ts) OVER (by_arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM (
        SELECT * REPLACE (timezone('UTC', record_ts) AS record_ts, timezone('UTC', arrived_at) AS arrived_at)
        FROM change_records
    )
    WINDOW by_arrival AS (ORDER BY arrived_at, topic, partition_id, record_offset)
),
records AS (SELECT DISTINCT * EXCLUDE (stream_time) FROM deliveries),
changes AS (
    SELECT * REPLACE (coalesce(label, 'parse-error') AS label, coalesce(website, 'parse-error') AS website),
           coalesce(ten_seconds + INTERVAL 10 SECOND <= stream_time, false) AS late_for_ten_seconds,
           coalesce(minute + INTERVAL 1 MINUTE <= stream_time, false) AS late_for_minute
    FROM deliveries LEFT JOIN parsed USING (payload)
),
latest_changes AS (
    SELECT * FROM changes WHERE doc_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY arrival DESC) = 1
),
feed_changes AS (
    SELECT * REPLACE (coalesce(label, 'parse-error') AS label, coalesce(website, 'parse-error') AS website,
                      timezone('UTC', captured_at) AS captured_at)
    FROM feed_messages LEFT JOIN parsed USING (payload)
),
document_terms AS (
    SELECT doc_id, field_name, lower(unnest(terms)) AS term, generate_subscripts(terms, 1) - 1 AS place
    FROM (
        SELECT doc_id, field_name, regexp_extract_all(val ->> '$', '[\p{L}\p{Nd}]+') AS terms
        FROM indexed_documents JOIN top_fields USING (payload)
        WHERE field_name IN ('title', 'comment') AND json_type = 'string'
    )
),
commits AS (SELECT * REPLACE (timezone('UTC', committed_at) AS committed_at) FROM group_commits),
latest_commits AS (
    SELECT * FROM commits
    QUALIFY row_number() OVER (PARTITION BY group_name, topic, partition_id ORDER BY committed_at DESC, commit_id DESC) = 1
)
