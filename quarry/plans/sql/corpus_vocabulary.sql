WITH
-- include: document_tokens,
-- include: term_frequencies,
st AS (SELECT term, count(*) AS df, sum(count) AS cf FROM term_frequencies GROUP BY 1),
kept AS (
    SELECT * FROM st WHERE df >= 2 AND df <= 0.95 * (SELECT count(*) FROM document_tokens)
    ORDER BY cf DESC, term LIMIT 1000
)
SELECT term, df, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_index FROM kept
