WITH t AS (
SELECT doc_id, list_filter(regexp_extract_all(lower(regexp_replace(text, '[^\x20-\x7E]', '', 'g')), '[a-z0-9]+'),
                           lambda x: length(x) > 1 AND NOT list_contains(
                               ['a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'has', 'in', 'is',
                                'it', 'its', 'of', 'on', 'that', 'the', 'to', 'was', 'were', 'will', 'with'], x)) AS tokens
FROM documents
)
SELECT doc_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM t
