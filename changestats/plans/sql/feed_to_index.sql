SELECT doc_id, payload, capture_id
FROM feed_changes
WHERE doc_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY captured_at DESC, capture_id DESC, message_no DESC) = 1
