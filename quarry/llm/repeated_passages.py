"""Removing passages that repeat anywhere in a corpus.

A window is ``window`` consecutive words of one document, and it recurs when the same words start
somewhere else too. The work runs in shards of documents of about ``SHARD_BYTES``:

1. Each shard hashes its windows and sends every distinct one once, dealt by hash. The receiving
   tasks confirm which windows recur and answer with one bit for each. A passage that a third of
   the corpus shares is thus one entry per shard, never one row per document.
2. Each shard compiles an Aho-Corasick automaton from its confirmed passages and streams all its
   documents through it. The words that the matches cover are cut. A run of confirmed windows is
   covered by a few of them, side by side, so the automaton stays small beside the text.
"""

from __future__ import annotations

import math
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import BETWEEN_SPACES, Words, hash_words, row_blocks, spans, text_buffer

#: Text held by one shard; bounds the memory of a task.
SHARD_BYTES = 6 << 20
#: Windows that one confirming task sorts at a time.
BUCKET_WINDOWS = 1 << 19


def _shard_words(texts: pa.Array) -> Words:
    data, offsets = text_buffer(texts)
    parts, bounds, total = [], [np.zeros(1, np.int64)], 0
    for start, stop in row_blocks(offsets):
        cut = offsets[start:stop + 1]
        words = hash_words(data[cut[0]:cut[-1]], cut - cut[0], BETWEEN_SPACES, fold=None)
        parts.append(words.hashes)
        bounds.append(words.bounds[1:] + total)
        total += len(words.hashes)
    return Words(np.concatenate(parts) if parts else np.zeros(0, np.uint64), np.concatenate(bounds))


def _bucket_edges(distinct: np.ndarray, bits: int) -> np.ndarray:
    """Where each bucket (the top ``bits`` of the hash) begins in sorted hashes."""
    firsts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(distinct, firsts), len(distinct))


def _send_windows(window: int, bits: int):
    def send(table: pa.Table) -> pa.Table:
        _, hashes = spans(_shard_words(table["text"]), window)
        distinct, counts = np.unique(hashes, return_counts=True)
        edges = _bucket_edges(distinct, bits)
        full = np.flatnonzero(np.diff(edges))
        pieces = [(edges[b], edges[b + 1]) for b in full]
        shard = table["shard"][0].as_py()
        return pa.table({
            "bucket": pa.array(full, pa.int32()),
            "shard": pa.array(np.full(len(full), shard), pa.int64()),
            "windows": pa.array([distinct[a:b].tobytes() for a, b in pieces], pa.binary()),
            "again": pa.array([np.packbits(counts[a:b] > 1).tobytes() for a, b in pieces], pa.binary()),
        })
    return send


def _confirm(table: pa.Table) -> pa.Table:
    """Answer each shard with one bit per window it sent: whether the window recurs."""
    sent = [np.frombuffer(x, np.uint64) for x in table["windows"].to_pylist()]
    windows = np.concatenate(sent)
    recurs = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(w)).astype(bool)
                             for x, w in zip(table["again"].to_pylist(), sent)])
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    recurs[order[1:][same]] = True
    recurs[order[:-1][same]] = True
    ends = np.cumsum([len(w) for w in sent])
    parts = np.split(recurs, ends[:-1])
    some = pa.array([i for i, p in enumerate(parts) if p.any()], pa.int64())
    return pa.table({
        "bucket": table["bucket"].take(some),
        "shard": table["shard"].take(some),
        "recurs": pa.array([np.packbits(parts[i]).tobytes() for i in some.to_pylist()], pa.binary()),
    })


def _symbols(hashes: np.ndarray) -> str:
    """One character for each word, from 20 bits of its hash; a passage has hundreds of bits."""
    return (np.uint64(0x10000) + (hashes >> np.uint64(44))).astype("<u4").tobytes().decode("utf-32-le")


def _passages(symbols: str, recurring: np.ndarray, window: int) -> set[str]:
    """Pieces of ``window`` words that together cover all recurring windows (given by their first words)."""
    opens = np.append(True, np.diff(recurring) > 1)
    first = recurring[opens][np.cumsum(opens) - 1]
    closes = np.append(opens[1:], True)
    chosen = recurring[((recurring - first) % window == 0) | closes]
    return {symbols[at:at + window] for at in chosen.tolist()}


def _covered_words(words: Words, recurring: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in an occurrence of a recurring passage."""
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    if len(recurring):
        symbols = _symbols(words.hashes)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for passage in _passages(symbols, recurring, window):
            automaton.add_word(passage)
        automaton.make_automaton()
        # Texts are streamed one by one, so no match reaches over the end of one.
        ends = np.fromiter((at + end + 1 for at, stop in zip(words.bounds.tolist(), words.bounds[1:].tolist())
                            for end, _ in automaton.iter(symbols[at:stop])), dtype=np.int64)
        np.add.at(change, ends - window, 1)
        np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def _cut_passages(window: int, bits: int, columns: list[str], respace: bool):
    def cut(documents: pa.Table, answers: pa.Table) -> pa.Table:
        words = _shard_words(documents["text"]) if len(documents) else None
        removed = []
        texts = []
        if words is not None:
            starts, hashes = spans(words, window)
            distinct, number = np.unique(hashes, return_inverse=True)
            edges = _bucket_edges(distinct, bits)
            recurs = np.zeros(len(distinct), dtype=bool)
            for bucket, flags in zip(answers["bucket"].to_pylist(), answers["recurs"].to_pylist()):
                a, b = edges[bucket], edges[bucket + 1]
                recurs[a:b] = np.unpackbits(np.frombuffer(flags, np.uint8), count=b - a)
            gone = _covered_words(words, starts[recurs[number]], window)
            before = np.concatenate(([0], np.cumsum(gone)))[words.bounds]
            removed = np.diff(before)
            for row, text in enumerate(documents["text"]):
                text = text.as_py()
                if removed[row]:
                    keep = ~gone[words.bounds[row]:words.bounds[row + 1]]
                    text = b" ".join(compress(text.encode().split(), keep.tolist())).decode()
                elif respace:
                    text = b" ".join((text or "").encode().split()).decode()
                texts.append(text)
        n_words = np.diff(words.bounds) if words is not None else []
        return pa.table([pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()),
                         pa.array(texts, pa.string()), *(documents[c] for c in columns)],
                        names=["n_words", "n_removed", "text", *columns])
    return cut


def remove_repeated_passages(documents: DataFrame, *columns: str, window: int = 35,
                             respace: bool = False) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words occurring more than once.

    ``documents`` has ``doc_id`` and ``text``; of the rest only the given ``columns`` are kept.
    Words are runs of characters other than ASCII white space and are compared as written. Windows
    are judged on the given texts, not on what is left of them, and a passage loses all its
    occurrences.

    Returns ``doc_id``, the ``columns``, ``n_words``, ``n_removed`` and ``text``: the kept words joined by one space
    where something was cut, otherwise the text as it was (with ``respace``, joined the same way).
    A null text has no words and stays null (with ``respace``, empty); a text shorter than a window
    loses nothing. Rows that share a ``doc_id`` are separate documents. An empty table gives an
    empty result.
    """
    columns = tuple(dict.fromkeys(("doc_id", *columns)))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(total / SHARD_BYTES))
    bits = max(1, math.ceil(math.log2(max(2, total / 6 / BUCKET_WINDOWS))))
    # Both uses of the sharded texts are one exchange in the plan, so texts are shuffled once.
    sharded = (documents
               .select("text", *columns,
                       F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"))
               .repartition(shards, "shard"))
    sent = sharded.groupBy("shard").applyInArrow(
        _send_windows(window, bits), "bucket int, shard long, windows binary, again binary")
    answers = sent.groupBy("bucket").applyInArrow(_confirm, "bucket int, shard long, recurs binary")
    return (sharded.groupBy("shard").cogroup(answers.groupBy("shard"))
            .applyInArrow(_cut_passages(window, bits, list(columns), respace), T.StructType(
                [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                 T.StructField("text", T.StringType()), *(documents.schema[c] for c in columns)]))
            .select(*columns, "n_words", "n_removed", "text"))
