"""Packing documents into fixed-length training sequences by best fit.

Documents are cut into pieces of at most ``capacity``; full pieces are sequences of their own and
the rest are packed, longest first. Open bins are kept in order of the room they have left and
carry bitmaps of the sources and duplicate clusters inside. The search starts at the tightest bin
with enough room and goes on to the next ones until a bin without a conflict is found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that one task packs together. Sequences never span shards, which costs at most a few
#: part-filled bins in each.
SHARD_DOCUMENTS = 8_000


def _bitmaps(keys: pa.ChunkedArray) -> np.ndarray:
    """A bit for each value that occurs more than once: word number and mask, or mask 0."""
    codes = keys.combine_chunks().dictionary_encode()
    codes = (codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes).indices
    codes = codes.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    values, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
    bit = np.full(len(values), -1)
    shared = (counts > 1) & (values >= 0)
    bit[shared] = np.arange(shared.sum())
    return bit[inverse]


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int) -> np.ndarray:
    """Bin number of each piece; ``sources`` and ``clusters`` are bit numbers, -1 for none."""
    width = [max(1, math.ceil((int(b.max(initial=-1)) + 1) / 64)) for b in (sources, clusters)]
    room = np.zeros(0, dtype=np.int64)          # of the open bins, ascending
    names = np.zeros(0, dtype=np.int64)
    used = np.zeros((0, sum(width)), dtype=np.uint64)
    result, bins = np.zeros(len(sizes), dtype=np.int64), 0
    for piece in np.lexsort((np.arange(len(sizes)), -sizes)):
        size = int(sizes[piece])
        marks = [(offset + int(bit) // 64, np.uint64(1 << (int(bit) % 64)))
                 for offset, bit in ((0, sources[piece]), (width[0], clusters[piece])) if bit >= 0]
        at, step, found = int(np.searchsorted(room, size)), 32, -1
        while at < len(room) and found < 0:
            free = np.ones(min(step, len(room) - at), dtype=bool)
            for word, mask in marks:
                free &= used[at:at + step, word] & mask == 0
            first = int(free.argmax())
            found = at + first if free[first] else -1
            at, step = at + step, step * 4
        if found < 0:
            name, left, bits = bins, capacity - size, np.zeros(sum(width), dtype=np.uint64)
            bins += 1
            old = None
        else:
            name, left, bits, old = int(names[found]), int(room[found]) - size, used[found].copy(), found
        for word, mask in marks:
            bits[word] |= mask
        result[piece] = name
        new = int(np.searchsorted(room, left))
        if old is None:
            room, names = np.insert(room, new, left), np.insert(names, new, name)
            used = np.insert(used, new, bits, axis=0)
        else:  # the bin has less room now and moves towards the front
            for table, value in ((room, left), (names, name), (used, bits)):
                table[new + 1:old + 1] = table[new:old].copy()
                table[new] = value
    return result


def _pack(capacity: int):
    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("length", "ascending")])
        length = table["length"].to_numpy()
        full, rest = length // capacity, length % capacity
        tail = np.flatnonzero(rest)
        sources, clusters = _bitmaps(table["source"]), _bitmaps(table["cluster"])
        bins = best_fit(rest[tail], sources[tail], clusters[tail], capacity)
        whole = np.repeat(np.arange(len(length)), full)
        number = np.arange(len(whole)) - np.repeat(np.cumsum(full) - full, full)
        row = np.concatenate((whole, tail))
        start = np.concatenate((number * capacity, full[tail] * capacity))
        size = np.concatenate((np.full(len(whole), capacity), rest[tail]))
        sequence = np.concatenate((np.arange(len(whole)) + bins.max(initial=-1) + 1, bins))
        order = np.lexsort((row, sequence))
        row, start, size, sequence = row[order], start[order], size[order], sequence[order]
        opens = np.flatnonzero(np.diff(sequence, prepend=-1))
        before = np.cumsum(size) - size
        offset = before - np.repeat(before[opens], np.diff(np.append(opens, len(row))))
        shard = table["shard"][0].as_py()
        return pa.table({
            "sequence_id": pa.array(sequence + (shard << 32), pa.int64()),
            "offset": pa.array(offset, pa.int64()), "doc_id": table["doc_id"].take(pa.array(row)),
            "start": pa.array(start, pa.int64()), "length": pa.array(size, pa.int64())})
    return pack


def pack_documents(documents: DataFrame, capacity: int = 8192, length: Column | None = None,
                   cluster: Column | None = None) -> DataFrame:
    """Lay documents out in sequences of ``capacity`` without mixing conflicting ones.

    Two documents of one ``source``, or of one duplicate cluster, never share a sequence. ``length``
    is the size of a document (by default the UTF-8 bytes of ``text``, the tokens of a byte-level
    model) and ``cluster`` its duplicate cluster (by default the hash of its text, so exact copies).

    Returns one row per piece: ``sequence_id``, ``offset`` in the sequence, ``doc_id``, ``start`` in
    the document and ``length``. The pieces of a document cover it whole. Null and empty texts have
    nothing to place and give no row. Documents without a source or cluster conflict with none by it.
    """
    sized = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        (F.octet_length("text") if length is None else length).cast("long").alias("length"),
        (F.xxhash64("text") if cluster is None else cluster).cast("string").alias("cluster")
    ).where("length > 0")
    shards = max(1, math.ceil(documents.count() / SHARD_DOCUMENTS))
    return (sized.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
            .repartition(shards, "shard")  # a task per shard, however few bytes it has
            .groupBy("shard").applyInArrow(
                _pack(capacity), "sequence_id long, offset long, doc_id long, start long, length long"))
