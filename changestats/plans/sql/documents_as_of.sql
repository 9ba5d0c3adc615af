SELECT request_id, count(arrival) > 0 AS found, max(arrived_at) AS version_at, arg_max(c.payload, arrival) AS payload
FROM document_requests r
LEFT JOIN changes c ON c.doc_id = r.doc_id AND c.arrived_at <= timezone('UTC', r.requested_at)
WHERE verb = 'GET'
GROUP BY request_id
