WITH
-- include: document_tokens
SELECT doc_id, term, count(*) AS count FROM (SELECT doc_id, unnest(tokens) AS term FROM document_tokens)
GROUP BY ALL
