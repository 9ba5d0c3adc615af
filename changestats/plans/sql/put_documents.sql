WITH writes AS (
    SELECT DISTINCT request_id, requested_at, doc_id,
           coalesce(doc_id <> '' AND payload IN (SELECT payload FROM objects), false) AS is_accepted
    FROM document_requests WHERE verb = 'PUT'
),
numbered AS (
    SELECT *, count(*) FILTER (is_accepted) OVER (PARTITION BY doc_id ORDER BY requested_at, request_id) AS write_no FROM writes
)
SELECT request_id, doc_id,
       CASE WHEN NOT is_accepted THEN 'rejected' WHEN i.doc_version IS NULL AND write_no = 1 THEN 'created'
            ELSE 'updated' END AS outcome,
       CASE WHEN is_accepted THEN coalesce(i.doc_version, 0) + write_no END AS doc_version
FROM numbered LEFT JOIN indexed_documents i USING (doc_id)
