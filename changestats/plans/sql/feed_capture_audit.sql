WITH captures AS (
    SELECT capture_id, lag(capture_id) OVER (PARTITION BY collector ORDER BY captured_at, capture_id) AS previous_id
    FROM feed_captures
)
SELECT capture_id,
       (SELECT count(*) FROM feed_messages m WHERE m.capture_id = c.capture_id) AS messages,
       EXISTS (FROM framed_lines l WHERE l.capture_id = c.capture_id AND frame_end IS NULL AND line <> '') AS is_cut,
       (SELECT arg_max(regexp_replace(line, '^id: ?', ''), line_no) FROM framed_lines l
        WHERE l.capture_id = c.capture_id AND frame_end IS NOT NULL AND line LIKE 'id:%') AS last_event_id,
       (SELECT count(*) FROM feed_messages m
        WHERE m.capture_id = c.capture_id
          AND EXISTS (FROM feed_messages p WHERE p.capture_id = c.previous_id AND p.payload = m.payload)) AS repeated_messages
FROM captures c
