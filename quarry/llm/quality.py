"""Document quality by hashed word n-grams and logistic regression.

Tokens are runs of letters and digits, and runs of other signs. Every token gives four features,
hashed into ``SLOTS`` weights: itself, itself with the token before, the shapes of the two (letter
case, digits, signs), and whether it repeats a token just before it. The model is trained by
follow-the-regularised-leader (FTRL-proximal) updates and a text is scored as one sparse dot
product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import hash_words, mix, row_blocks, text_buffer
from quarry.session import materialize

SLOTS = 1 << 18
#: Feature values are shares of a text's features times this.
SCALE = 20.0
#: UTF-8 bytes of text that the model is trained on at most, plus one text.
TRAINING_BYTES = 64 << 20

_TOKENS = np.full(256, 2, dtype=np.uint8)
_TOKENS[list(b" \t\n\x0b\x0c\r")] = 0
_TOKENS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = ord("0"), ord("A"), ord("a"), ord("a")


class QualityModel(NamedTuple):
    weights: np.ndarray
    offset: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of all texts, in order, and where each text's begin."""
    tokens = hash_words(data, offsets, _TOKENS, fold=None)
    shapes = hash_words(data, offsets, _TOKENS, fold=_SHAPE).hashes if len(tokens.hashes) else tokens.hashes
    word, n = tokens.hashes, len(tokens.hashes)
    before, shape_before = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    before[1:], shape_before[1:] = word[:-1], shapes[:-1]
    two_before = np.zeros(n, np.uint64)
    two_before[2:] = word[:-2]
    heads = tokens.bounds[:-1][np.diff(tokens.bounds) > 0]
    before[heads] = shape_before[heads] = two_before[heads] = 0
    two_before[(heads + 1)[heads + 1 < n]] = 0
    repeats = (word == before).astype(np.uint64) + np.uint64(2) * (word == two_before).astype(np.uint64)
    slots = np.stack((word, mix(word + before * np.uint64(3)), mix(shapes + shape_before * np.uint64(5)),
                      mix(repeats + np.uint64(11))), axis=1) >> np.uint64(64 - 18)
    return slots.ravel().astype(np.int64), tokens.bounds * 4


def _ftrl(texts: pa.Array, labels: np.ndarray, passes: int, alpha: float, beta: float, l1: float,
          l2: float) -> tuple[np.ndarray, float]:
    """Train on the given texts, one update per text."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    data, offsets = text_buffer(texts)
    examples = []
    for row in range(len(labels)):
        slots, _ = _features(data[offsets[row]:offsets[row + 1]], np.array([0, offsets[row + 1] - offsets[row]]))
        index, count = np.unique(slots, return_counts=True)
        examples.append((np.append(index, SLOTS).astype(np.int32),
                         np.append(count * (SCALE / max(1, len(slots))), 1.0).astype(np.float32)))

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))

    for epoch in range(passes):
        for row in np.random.default_rng(epoch).permutation(len(labels)):
            index, value = examples[row]
            zi, ni = z[index], n[index]
            w = weights(zi, ni)
            p = 1 / (1 + np.exp(-np.clip(w @ value, -30, 30)))
            g = (p - labels[row]) * value
            z[index] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[index] = ni + g * g
    w = weights(z, n)
    return w[:SLOTS].astype(np.float32), float(w[SLOTS])


def _within(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Whole texts of the sample, in order of their ids' hashes, until ``max_bytes`` are reached."""
    sample = materialize(sample.select("doc_id", "text", "label"))
    sizes = sample.groupBy("doc_id").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n_bytes"))
    before = F.sum("n_bytes").over(Window.partitionBy(F.lit(0)).orderBy(F.xxhash64("doc_id"), "doc_id")) - F.col("n_bytes")
    chosen = sizes.withColumn("before", before).where(F.col("before") < max_bytes).select("doc_id")
    return sample.join(F.broadcast(chosen), "doc_id")  # ids of a bounded sample


def train_quality(sample: DataFrame, passes: int = 4, alpha: float = 0.3, beta: float = 0.1,
                  l1: float = 0.01, l2: float = 0.01, max_bytes: int = TRAINING_BYTES) -> QualityModel:
    """Fit the model on a bounded sample of labelled texts (``doc_id``, ``text``, ``label``).

    Updates are sequential, so one executor task trains on the whole sample. The caller bounds its
    rows; of very long texts, only as many are used as fit in ``max_bytes``, each of them whole. An
    empty sample gives a model that scores every text 0.5.
    """
    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        weights, offset = _ftrl(table["text"], table["label"].to_numpy(), passes, alpha, beta, l1, l2)
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary()), "offset": [offset]})

    rows = (_within(sample, max_bytes).withColumn("all", F.lit(0)).groupBy("all")
            .applyInArrow(train, "weights binary, offset double").collect())  # one row of fixed size
    if not rows:
        return QualityModel(np.zeros(SLOTS, np.float32), 0.0)
    return QualityModel(np.frombuffer(bytes(rows[0].weights), np.float32), rows[0].offset)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score whole texts: ``doc_id`` and ``score`` (0 to 1, higher for good quality).

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored and every row gives one
    row. Null and empty texts have no features and get the score of the offset alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # SLOTS numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = shared.value
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for start, stop in row_blocks(offsets):
                cut = offsets[start:stop + 1]
                slots, bounds = _features(data[cut[0]:cut[-1]], cut - cut[0])
                running = np.concatenate(([0.0], np.cumsum(weights[slots], dtype=np.float64)))
                total = running[bounds[1:]] - running[bounds[:-1]]
                value = offset + SCALE * total / np.maximum(1, np.diff(bounds))
                yield pa.record_batch({"doc_id": batch["doc_id"][start:stop],
                                       "score": pa.array(1 / (1 + np.exp(-np.clip(value, -30, 30))))})
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
