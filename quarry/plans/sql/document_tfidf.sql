WITH
-- include: corpus_vocabulary,
-- include: document_tokens,
-- include: term_frequencies,
j AS (
    SELECT f.doc_id, f.term, ln((1 + (SELECT count(*) FROM document_tokens)) / (1 + v.df)) + 1 AS idf, f.count
    FROM term_frequencies f JOIN corpus_vocabulary v USING (term)
)
SELECT doc_id, term, idf, count * idf / sqrt(sum((count * idf) * (count * idf)) OVER (PARTITION BY doc_id)) AS weight
FROM j
