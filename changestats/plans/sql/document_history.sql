WITH versions AS (
    SELECT * FROM changes WHERE doc_id IS NOT NULL
    QUALIFY payload IS DISTINCT FROM lag(payload) OVER (PARTITION BY doc_id ORDER BY arrival)
)
SELECT doc_id, row_number() OVER in_order AS version_no, payload, arrived_at AS valid_from,
       lead(arrived_at) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY doc_id ORDER BY arrival)
