WITH logged AS (
    SELECT doc_id, arg_max(payload, arrival) AS payload, count(DISTINCT arrival) AS writes
    FROM changes WHERE doc_id IS NOT NULL GROUP BY ALL
)
SELECT doc_id, coalesce(l.payload, i.payload) AS payload, coalesce(i.doc_version, 0) + coalesce(writes, 0) AS doc_version,
       CASE WHEN i.doc_version IS NULL THEN 'created' WHEN writes IS NULL THEN 'untouched' ELSE 'updated' END AS outcome
FROM logged l FULL JOIN indexed_documents i USING (doc_id)
