SELECT DISTINCT request_id, r.doc_id, i.doc_id IS NOT NULL AS found, doc_version, i.payload
FROM document_requests r LEFT JOIN indexed_documents i ON i.doc_id = r.doc_id
WHERE verb = 'GET'
