WITH p AS (
    SELECT doc_id, list_filter(list_transform(string_split_regex(text, '[.?!]'),
               lambda x: trim(regexp_replace(lower(x), '[\n\r]', ' ', 'g'))), lambda x: x <> '') AS s
    FROM documents
), u AS (SELECT doc_id, unnest(s) AS sentence, unnest(range(len(s))) AS seq FROM p)
SELECT doc_id, CAST(seq AS INTEGER) AS seq, sentence, CAST(len(string_split(sentence, ' ')) AS INTEGER) AS n_words
FROM u
