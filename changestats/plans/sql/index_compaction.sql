WITH segments AS (
    SELECT doc_id, date_trunc('hour', arrived_at) AS segment_start, strlen(arg_max(payload, arrival)) AS bytes
    FROM changes WHERE doc_id IS NOT NULL GROUP BY ALL
)
SELECT segment_start, count(*) AS written_docs, count(*) FILTER (is_live) AS live_docs,
       coalesce(sum(bytes) FILTER (NOT is_live), 0)::BIGINT AS reclaimed_bytes
FROM (SELECT *, segment_start = max(segment_start) OVER (PARTITION BY doc_id) AS is_live FROM segments)
GROUP BY ALL
