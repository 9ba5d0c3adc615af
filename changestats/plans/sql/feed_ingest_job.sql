SELECT capture_id, message_no, 'changes' AS topic, NULL::VARCHAR AS record_key, payload FROM feed_messages
