WITH
-- include: sentence_split,
m AS (
    SELECT doc_id, seq, regexp_matches(sentence, '[\p{L}\p{Nd}]@[\p{L}\p{Nd}]') AS c,
           regexp_matches(sentence, '(?i)(password|api key|api_key|token)') AS s,
           regexp_matches(sentence, '(?i)(license|licence)') AS l
    FROM sentence_split
)
SELECT doc_id, seq, CASE WHEN l THEN 'license' WHEN s THEN 'secret' ELSE 'contact' END AS label,
       CAST(c::INT + s::INT + l::INT AS INTEGER) AS rules_matched
FROM m WHERE c OR s OR l
