WITH ranked AS (
    SELECT field_name AS facet, val ->> '$' AS facet_value, count(*) AS document_count,
           row_number() OVER (PARTITION BY facet ORDER BY document_count DESC, facet_value) AS facet_rank
    FROM indexed_documents JOIN top_fields USING (payload)
    WHERE field_name IN ('server_name', 'type', 'user', 'log_type') AND json_type = 'string'
    GROUP BY facet, facet_value
)
SELECT facet, facet_rank::INTEGER AS facet_rank, facet_value, document_count,
       coalesce(sum(document_count) FILTER (facet_rank > 10) OVER (PARTITION BY facet), 0)::BIGINT AS other_count
FROM ranked
QUALIFY facet_rank <= 10
