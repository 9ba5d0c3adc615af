SELECT website, count(*) AS deliveries, count(DISTINCT arrival) AS record_count,
       count(DISTINCT arrival) FILTER (doc_id IS NULL) AS records_without_id, count(DISTINCT doc_id) AS document_count,
       record_count - records_without_id - document_count AS resent_records
FROM changes
GROUP BY website
