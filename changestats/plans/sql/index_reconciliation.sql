SELECT doc_id,
       CASE WHEN l.payload IS NULL THEN 'index_only'
            WHEN l.payload = i.payload THEN 'current'
            WHEN l.arrived_at > ALL (SELECT timezone('UTC', indexed_at) FROM indexed_documents) THEN 'pending'
            WHEN i.payload IS NULL THEN 'missing'
            ELSE 'stale' END AS status
FROM latest_changes l FULL JOIN indexed_documents i USING (doc_id)
