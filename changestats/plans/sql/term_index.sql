SELECT term, doc_id, field_name, count(*) AS frequency, min(place) AS first_position FROM document_terms GROUP BY ALL
