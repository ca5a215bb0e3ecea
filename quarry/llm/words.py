"""Vectorised word hashing over Arrow text columns.

Texts stay in Arrow's UTF-8 buffers: NumPy finds the words of a whole block of rows at once and
gives each a 64-bit hash, so nothing here runs per word in Python. A hash is a polynomial over
random byte values, read off one running sum over the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows are taken in blocks of about this many bytes (a longer text is a block of its own), which
#: bounds the arrays built beside the text.
BLOCK_BYTES = 1 << 19

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = np.asarray(x, dtype=np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for i below at least ``n``."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(2 * BLOCK_BYTES, n)
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            factors = np.full(size, b, dtype=np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors))
        have = _powers[base] = (tables[0], tables[1])
    return have


def byte_classes(word: str | None = None, space: bytes | None = None) -> np.ndarray:
    """A table of 256 flags: which bytes belong to words.

    ``word`` lists the ASCII characters of words (all non-ASCII characters count as well);
    ``space`` lists the separators instead, and every other byte belongs to words.
    """
    table = np.ones(256, dtype=np.uint8)
    if space is not None:
        table[list(space)] = 0
    else:
        table[:128] = 0
        table[[ord(c) for c in word or ""]] = 1
    return table


#: Words of letters, digits and non-ASCII characters, with A-Z lower-cased by LOWER.
ALPHANUMERIC = byte_classes("0123456789abcdefghijklmnopqrstuvwxyz")
#: Words between white space.
BETWEEN_SPACES = byte_classes(space=b" \t\n\x0b\x0c\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a block of texts: their hashes, and each text's first word (plus the end)."""

    hashes: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the byte offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes, or of a single longer row."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


def hash_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = ALPHANUMERIC,
               fold: np.ndarray | None = LOWER) -> Words:
    """Words of the texts that ``offsets`` cut from ``data``: runs of bytes of one non-zero class."""
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    if fold is not None:
        data = fold[data]
    kind = classes[data]
    change = np.empty(n + 1, dtype=bool)
    change[0] = change[n] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:n])
    change[offsets] = True
    edges = np.flatnonzero(change)
    is_word = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][is_word], edges[1:][is_word]
    powers, inverse = _power_tables(_BYTE_BASE, n + 1)
    running = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:n], out=running[1:])
    hashes = mix((running[ends] - running[starts]) * inverse[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def spans(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words within one text."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    powers, inverse = _power_tables(_WORD_BASE, n + 1)
    running = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * powers[:n], out=running[1:])
    hashes = mix((running[size:] - running[:-size]) * inverse[:n - size + 1])
    end_of_text = np.repeat(words.bounds[1:], np.diff(words.bounds))
    inside = np.flatnonzero(np.arange(size, n + 1) <= end_of_text[:n - size + 1])
    return inside, hashes[inside]


def sequence_hashes(words: Words) -> np.ndarray:
    """One hash for each text's whole sequence of words (texts without words share one)."""
    n = len(words.hashes)
    powers, inverse = _power_tables(_WORD_BASE, n + 1)
    running = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words.hashes * powers[:n], out=running[1:])
    first, last = words.bounds[:-1], words.bounds[1:]
    return mix((running[last] - running[first]) * inverse[first] + (last - first).astype(np.uint64))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` consecutive values, the last one on a tie."""
    best, place, reach = values, np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        take = right <= left
        place = np.where(take, place[step:], place[:-step])
        best = np.where(take, right, left)
        reach += step
    return place
