WITH
-- include: document_tokens,
-- include: term_frequencies,
pt AS (SELECT term, sum(count) AS c FROM term_frequencies GROUP BY 1),
top AS (SELECT term, c FROM pt ORDER BY c DESC, term LIMIT 1)
SELECT count(*) AS documents, CAST(median(n_tokens) AS DOUBLE) AS median_tokens,
       sum(n_tokens) AS total_tokens, (SELECT count(*) FROM pt) AS distinct_tokens,
       count(*) FILTER (WHERE n_tokens = 0) AS empty_documents,
       (SELECT term FROM top) AS top_token, (SELECT CAST(c AS BIGINT) FROM top) AS top_count
FROM document_tokens
