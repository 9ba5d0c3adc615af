SELECT doc_id, payload FROM latest_changes
