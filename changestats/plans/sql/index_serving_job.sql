WITH writes AS (
    SELECT doc_id, payload, doc_version AS weight, 0 AS step, 0 AS place FROM indexed_documents
    UNION
    SELECT doc_id, payload, 1, 1, arrival FROM changes WHERE doc_id IS NOT NULL
    UNION
    SELECT doc_id, payload, 1, 2, dense_rank() OVER (ORDER BY requested_at, request_id) FROM document_requests
    WHERE verb = 'PUT' AND doc_id <> '' AND payload IN (SELECT payload FROM objects)
),
final AS (
    SELECT doc_id, sum(weight)::BIGINT AS doc_version, last(payload ORDER BY step, place) AS payload FROM writes GROUP BY ALL
)
SELECT DISTINCT request_id, doc_id, doc_version IS NOT NULL AS found, doc_version, final.payload
FROM document_requests LEFT JOIN final USING (doc_id)
WHERE verb = 'GET'
