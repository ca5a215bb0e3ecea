"""Finding benchmark passages in training documents by winnowing.

A benchmark item is cut into windows of ``window`` consecutive words; an item with fewer words is
one window. Winnowing keeps, for each window, the smallest hash of the shorter word runs inside it.
Equal windows keep equal fingerprints, so every shared passage of at least a window is found.
Document windows whose fingerprint no item has are dropped in the scan; the others are extended to
the whole window and joined with the benchmark's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.membership import key_filter, passes
from quarry.llm.words import Words, hash_words, row_blocks, spans, text_buffer, window_minima


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and winnowed fingerprint of every window of ``size`` words."""
    starts, hashes = spans(words, size)
    if not len(starts):
        return starts, hashes, hashes
    gram = (size + 1) // 2
    at, grams = spans(words, gram)
    runs = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    runs[at] = grams
    return starts, hashes, runs[window_minima(runs, size - gram + 1)[starts]]


def _benchmark_windows(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            words = hash_words(data, offsets)
            counts = np.diff(words.bounds)
            for size in range(1, window + 1):
                starts, hashes, prints = _windows(words, size)
                item = words.text_of_word()[starts]
                mine = (counts[item] == size) | ((size == window) & (counts[item] > window))
                yield pa.record_batch({
                    "item_id": batch["item_id"].take(pa.array(item[mine])),
                    "size": pa.array(np.full(mine.sum(), size), pa.int32()),
                    "window_hash": pa.array(hashes[mine].view(np.int64)),
                    "fingerprint": pa.array(prints[mine].view(np.int64))})
    return cut


def _document_hits(filters: dict[int, np.ndarray]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for start, stop in row_blocks(offsets):
                cut = offsets[start:stop + 1]
                words = hash_words(data[cut[0]:cut[-1]], cut - cut[0])
                counts = np.diff(words.bounds)
                row, first, size, key = [np.arange(stop - start)], [np.zeros(stop - start, np.int64)], \
                    [np.zeros(stop - start, np.int64)], [np.zeros(stop - start, np.int64)]
                for length, bitmap in filters.items():
                    starts, hashes, prints = _windows(words, length)
                    near = passes(bitmap, prints)
                    text = words.text_of_word()[starts[near]]
                    row.append(text)
                    first.append(starts[near] - words.bounds[text])
                    size.append(np.full(len(text), length))
                    key.append(hashes[near].view(np.int64))
                row = np.concatenate(row)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(row + start)),
                    "n_words": pa.array(counts[row], pa.int64()),
                    "first": pa.array(np.concatenate(first), pa.int64()),
                    "size": pa.array(np.concatenate(size), pa.int32()),
                    "window_hash": pa.array(np.concatenate(key), pa.int64())})
    return scan


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame,
                            window: int = 10) -> DataFrame:
    """Words of each document that lie in an occurrence of a benchmark window.

    ``documents`` has ``doc_id`` (a long) and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns are ignored. Words are runs of ASCII letters and digits and non-ASCII characters,
    compared with A-Z lower-cased.

    Returns one row per ``doc_id``: ``n_words``, ``n_hit`` and ``items``, the sorted ids (as text)
    of the items with an occurring window. Null and wordless texts have no words and no hits; an
    item without words matches nothing; items that share a text all count. Rows that share a
    ``doc_id`` are reported as one document with the words of the longest. An empty benchmark gives
    every document zero hits.
    """
    windows = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
               .mapInArrow(_benchmark_windows(window),
                           "item_id string, size int, window_hash long, fingerprint long"))
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # at most ``window``
    filters = {n: key_filter(windows.where(F.col("size") == n), "fingerprint") for n in sizes}
    hits = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(_document_hits(filters),
                        "doc_id long, n_words long, first long, size int, window_hash long"))
    # Every document also has a row of size 0, which joins with nothing; its key is spread out.
    key = F.when(F.col("size") > 0, F.col("window_hash")).otherwise(F.xxhash64("doc_id"))
    known = windows.groupBy("size", "window_hash").agg(F.collect_set("item_id").alias("items"))
    found = (hits.withColumn("window_hash", key)
             .join(known, ["size", "window_hash"], "left")
             .withColumn("span", F.when(F.col("items").isNotNull(), F.struct(
                 F.col("first").alias("from"), (F.col("first") + F.col("size")).alias("to")))))
    # Overlapping windows count each word once: walk the spans in order and add what each adds.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["to"] - F.greatest(acc["end"], s["from"]))).alias("n"),
            F.greatest(acc["end"], s["to"]).alias("end")))["n"]
    return (found.groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"),
                 F.collect_set("items").alias("item_sets"))
            .select("doc_id", "n_words", covered.alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("item_sets"))).alias("items")))
