WITH
-- include: corpus_vocabulary,
-- include: document_tokens,
-- include: term_frequencies
SELECT f.doc_id, f.term, v.term_index, f.count FROM term_frequencies f JOIN corpus_vocabulary v USING (term)
