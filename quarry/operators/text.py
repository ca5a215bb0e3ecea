"""Text operators: cleaning and tokenising, vocabularies, TF-IDF and sentence rules.

Tokenising is a chain of native string and array expressions; vocabularies
are grouped counts. Term tables stay long (doc_id, term, value); vectors are
only built for model fitting.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The default stop words of the cleaned corpus, in alphabetical order.
STOP_WORDS = ["a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "has", "in", "is",
              "it", "its", "of", "on", "that", "the", "to", "was", "were", "will", "with"]
NON_PRINTABLE = r"[^\x20-\x7E]"
TOKEN = r"[a-z0-9]+"


def clean_tokens(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Lower-case ASCII tokens of two or more characters that are not stop words.

    Characters outside printable ASCII are deleted first, so a line break
    joins the words around it.
    """
    t = F.lower(F.regexp_replace(text, NON_PRINTABLE, ""))
    toks = F.regexp_extract_all(t, F.lit(TOKEN), 0)
    stops = F.array(*[F.lit(w.lower()) for w in stop_words]) if stop_words else None
    if stops is None:
        return F.filter(toks, lambda x: F.length(x) > 1)
    return F.filter(toks, lambda x: (F.length(x) > 1) & ~F.array_contains(stops, x))


def plain_words(text: Column) -> Column:
    """Lower-case words between white space, of two characters or more.

    Punctuation and characters outside printable ASCII are deleted first, which joins what stood
    around them; ASCII white space stays.
    """
    kept = F.regexp_replace(text, r"[^a-zA-Z0-9\x20\x09-\x0D]", "")
    return F.filter(F.split(F.lower(kept), r"[\x20\x09-\x0D]+"), lambda w: F.length(w) > 1)


def term_frequencies(tokens: DataFrame, doc: str = "doc_id", col: str = "tokens") -> DataFrame:
    """(doc, term, count) for every term occurring in a document.

    The explicit NULL filter keeps every use of this frame identical, so Spark
    reuses one shuffle (and one tokenising scan) for the counts and the
    vocabulary built from them.
    """
    return tokens.select(doc, F.explode(col).alias("term")).where(F.col("term").isNotNull()) \
        .groupBy(doc, "term").agg(F.count(F.lit(1)).alias("count"))


#: Bytes that no token holds: those in a text between tokens become spaces, those outside printable ASCII go.
_TO_WORDS = bytes(i if chr(i) in "abcdefghijklmnopqrstuvwxyz0123456789" else i + 32 if 65 <= i <= 90 else 32 for i in range(256))
_DROPPED = bytes([*range(32), 127])


def words_of(text: str | None) -> list[bytes]:
    """What ``clean_tokens`` finds in one text, stop words and single letters included."""
    return (text or "").encode("ascii", "ignore").translate(_TO_WORDS, _DROPPED).split()


def text_term_frequencies(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``term_frequencies`` of the clean tokens of texts, counted text by text before rows are made of them."""
    left_out = {w.encode() for w in STOP_WORDS}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                at, terms, counts = [], [], []
                for i, value in enumerate(part.column(text).to_pylist()):
                    found = {w: n for w, n in Counter(words_of(value)).items() if len(w) > 1 and w not in left_out}
                    at += [i] * len(found)
                    terms += found.keys()
                    counts += found.values()
                yield pa.RecordBatch.from_arrays([part.column(doc).take(pa.array(at, pa.int32())), pa.array(terms, pa.binary()).cast(pa.string()),
                                                  pa.array(counts, pa.int64())], [doc, "term", "count"])

    types = docs.select(doc).schema.add("term", "string").add("count", "long")
    return docs.select(doc, text).mapInArrow(count, types).groupBy(doc, "term").agg(F.sum("count").alias("count"))


def term_numbers(docs: DataFrame, terms: Sequence[str], doc: str = "doc_id", text: str = "text", out: str = "features") -> DataFrame:
    """The position in ``terms`` of each clean token of a text that is among them."""
    number = {w.encode(): i for i, w in enumerate(terms)}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[number[w] for w in words_of(value) if w in number] for value in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(doc), pa.array(found, pa.list_(pa.int32()))], [doc, out])

    return docs.select(doc, text).mapInArrow(look_up, docs.select(doc).schema.add(out, T.ArrayType(T.IntegerType())))


def vocabulary(tf: DataFrame, n_docs: Column, min_df: int = 2, max_df: float = 0.95,
               max_features: int | None = 1000) -> DataFrame:
    """Terms kept by document frequency, capped by corpus frequency (ties by term),
    with ``term_index`` in term order and their ``df``.

    The result is bounded by ``max_features`` rows; its windows run over it alone.
    """
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("cf"))
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * n_docs))
    if max_features:
        kept = kept.orderBy(F.col("cf").desc(), F.col("term")).limit(max_features)
    w = Window.orderBy("term")
    return kept.select("term", "df", (F.row_number().over(w) - 1).cast("int").alias("term_index"))


def smooth_idf(df: Column, n_docs: Column) -> Column:
    """ln((1 + N) / (1 + df)) + 1."""
    return F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + df)) + F.lit(1.0)


def tfidf_long(tf: DataFrame, vocab: DataFrame, n_docs: Column, doc: str = "doc_id") -> DataFrame:
    """Unit-length TF-IDF weights per (doc, term) over a vocabulary."""
    v = F.broadcast(vocab.select("term", "df"))
    j = tf.join(v, "term").withColumn("idf", smooth_idf(F.col("df"), n_docs)) \
        .withColumn("raw", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(doc)))
    return j.select(doc, "term", "idf", (F.col("raw") / norm).alias("weight"))


def count_vectorizer(vocab_terms: Sequence[str], input_col: str = "tokens",
                     output_col: str = "tf") -> CountVectorizerModel:
    """Term-count vectors over a fixed vocabulary (index = position in the list)."""
    return CountVectorizerModel.from_vocabulary(list(vocab_terms), inputCol=input_col,
                                                outputCol=output_col)


def idf_weights(vocab_rows, n_docs: int) -> list[float]:
    """Smoothed idf per vocabulary position, for ``ElementwiseProduct``."""
    return [math.log((1 + n_docs) / (1 + r["df"])) + 1 for r in vocab_rows]


SENTENCE_END = r"[.?!]"


def sentences(text: Column) -> Column:
    """Sentences of a text: split at '.', '?' and '!', lower-cased, line breaks made
    spaces, trimmed; empty pieces dropped."""
    pieces = F.split(text, SENTENCE_END, -1)
    cleaned = F.transform(pieces, lambda p: F.trim(F.regexp_replace(F.lower(p), r"[\n\r]", " ")))
    return F.filter(cleaned, lambda p: p != "")


def word_pieces(sentence: Column) -> Column:
    """Number of pieces when split at single spaces (two spaces give an empty piece)."""
    return F.size(F.split(sentence, " ", -1))


#: Keyword rules in order; the last rule that matches labels the sentence.
KEYWORD_RULES = [
    ("contact", r"[\p{L}\p{Nd}]@[\p{L}\p{Nd}]"),
    ("secret", r"(?i)(password|api key|api_key|token)"),
    ("license", r"(?i)(license|licence)"),
]


def keyword_label(sentence: Column, rules=KEYWORD_RULES) -> tuple[Column, Column]:
    """(label of the last matching rule, number of matching rules)."""
    label = None
    matched = None
    for name, pattern in rules:
        hit = sentence.rlike(pattern)
        label = F.when(hit, F.lit(name)) if label is None else F.when(hit, F.lit(name)) \
            .otherwise(label)
        matched = hit.cast("int") if matched is None else matched + hit.cast("int")
    return label, matched
