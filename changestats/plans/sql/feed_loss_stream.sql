SELECT f.capture_id, f.doc_id, min(c.arrived_at) AS logged_at, min(c.arrived_at) IS NULL AS is_lost
FROM feed_changes f
LEFT JOIN changes c ON c.doc_id = f.doc_id
    AND c.arrived_at BETWEEN f.captured_at - INTERVAL 3 HOUR AND f.captured_at + INTERVAL 3 HOUR
WHERE f.doc_id IS NOT NULL
GROUP BY ALL
