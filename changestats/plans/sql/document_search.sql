WITH lengths AS (SELECT doc_id, count(*) AS length FROM document_terms GROUP BY ALL),
postings AS (
    SELECT term, doc_id, count(*) AS frequency, count(*) OVER (PARTITION BY term) AS holders
    FROM document_terms GROUP BY term, doc_id
),
wanted AS (
    SELECT DISTINCT search_id, lower(unnest(regexp_extract_all(search_text, '[\p{L}\p{Nd}]+'))) AS term FROM saved_searches
),
scores AS (
    SELECT search_id, doc_id,
           sum(ln(1 + ((SELECT count(*) FROM lengths) - holders + 0.5) / (holders + 0.5))
               * frequency / (frequency + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM lengths)))) AS score
    FROM wanted JOIN postings USING (term) JOIN lengths USING (doc_id)
    GROUP BY search_id, doc_id
)
SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, doc_id))::INTEGER AS hit_rank,
       doc_id, score
FROM scores
QUALIFY hit_rank <= 10
