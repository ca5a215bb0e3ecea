"""Topic models trained by online variational Bayes, one pass over the documents for each update.

The method is that of MLlib's online optimiser, with its first topics, its learning rate and its adapted prior, but
it works on blocks of documents and reaches a document's topic shares in a few leaps instead of hundreds of small
steps. Spark adds up the blocks' sums in a tree of tasks; the driver holds only the topics, one number for each
topic and term.

A document is a list of term numbers, one for each time that a term occurs in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Documents in a block; it bounds the dense counts that a task works on.
BLOCK = 512


@dataclass(frozen=True)
class TopicModel:
    """``topics`` has the weight of every term in each topic, ``prior`` the usual share of each topic."""

    topics: np.ndarray
    prior: np.ndarray


def digamma(x: np.ndarray) -> np.ndarray:
    """The logarithmic derivative of the gamma function, for positive numbers."""
    low = sum(1.0 / (x + i) for i in range(6))
    y = 1.0 / (x + 6.0)
    y2 = y * y
    return np.log(x + 6.0) - 0.5 * y - y2 * (1 / 12 - y2 * (1 / 120 - y2 * (1 / 252 - y2 * (1 / 240 - y2 / 132)))) - low


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of ``digamma``."""
    low = sum(1.0 / (x + i) ** 2 for i in range(6))
    y = 1.0 / (x + 6.0)
    y2 = y * y
    return low + y + y2 / 2 + y * y2 * (1 / 6 - y2 * (1 / 30 - y2 * (1 / 42 - y2 / 30)))


def expected_log(weights: np.ndarray) -> np.ndarray:
    """Expected logarithm of the shares that a Dirichlet distribution with each row's ``weights`` gives."""
    return digamma(weights) - digamma(weights.sum(axis=-1, keepdims=True))


def infer(counts: np.ndarray, weights: np.ndarray, prior: np.ndarray, terms: np.ndarray, tolerance: float = 1e-3,
          leaps: int = 200) -> np.ndarray:
    """Topic weights of each document (row of ``counts``), improved from ``weights`` on until a step changes them by
    ``tolerance`` at most on average.

    ``terms`` has the exponent of each term's expected logarithm in each topic. Two steps show where a
    document is heading, and a leap in that direction saves the steps between; after ``leaps`` leaps only plain steps follow.
    """
    def step(counts: np.ndarray, now: np.ndarray) -> np.ndarray:
        theta = np.exp(expected_log(now))
        ratio = theta @ terms
        ratio += 1e-100
        np.divide(counts, ratio, out=ratio)
        return theta * (ratio @ terms.T) + prior

    out, left, now, tries = weights.copy(), np.arange(len(counts)), weights, 0
    while len(left):
        first = step(counts, now)
        moving = np.abs(first - now).mean(axis=1) > tolerance
        out[left] = first
        if not moving.all():
            left, counts, now, first = left[moving], counts[moving], now[moving], first[moving]
        second = step(counts, first)
        speed = first - now
        bend = second - first - speed
        length = np.sqrt((speed ** 2).sum(axis=1) / np.maximum((bend ** 2).sum(axis=1), 1e-300))[:, None]
        length = np.clip(length, 1.0, 1.0 if tries >= leaps else 1e3)
        now, tries = np.maximum(now + 2 * length * speed + length ** 2 * bend, prior), tries + 1
    return out


def count_blocks(batch: pa.RecordBatch, column: str, terms: int) -> Iterator[np.ndarray]:
    """How often each document (row) has each term, for a block of documents at a time."""
    for start in range(0, batch.num_rows, BLOCK):
        lists = batch.column(column).slice(start, BLOCK)
        row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        cell = row * terms + lists.flatten().to_numpy(zero_copy_only=False)
        yield np.bincount(cell, minlength=len(lists) * terms).reshape(len(lists), terms).astype(float)


def add_up(rows: DataFrame, column: str, terms: int, sums) -> np.ndarray:
    """The total of the flat array ``sums(counts)`` over all blocks of documents, None without documents."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for counts in count_blocks(batch, column, terms):
                part = sums(counts)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = rows.select(column).mapInArrow(task, "sums binary").rdd.map(lambda r: np.frombuffer(r["sums"]))
    return parts.treeReduce(np.add)


def fit_topics(rows: DataFrame, terms: int, k: int, seed: int, passes: int = 10, offset: float = 50.0,
               decay: float = 0.51, column: str = "features") -> TopicModel:
    """A model of ``k`` topics over ``terms`` terms, updated once in each pass over all documents."""
    start = rows.sparkSession.createDataFrame([(Vectors.dense([1.0] * terms),)], ["features"])
    topics = LDA(k=k, optimizer="online", seed=seed, maxIter=0).fit(start).topicsMatrix().toArray().T
    prior, documents = np.full(k, 1.0 / k), rows.count()
    for number in range(1, passes + 1):
        weight, likely = (offset + number) ** -decay, np.exp(expected_log(topics))

        def sums(counts: np.ndarray, prior=prior, likely=likely) -> np.ndarray:
            counts = counts[counts.any(axis=1)]
            log_shares = expected_log(infer(counts, np.ones((len(counts), k)), prior, likely))
            shares = np.exp(log_shares)
            found = shares.T @ (counts / (shares @ likely + 1e-100))
            return np.concatenate([[len(counts)], log_shares.sum(axis=0), found.ravel()])

        total = add_up(rows, column, terms, sums)
        used, log_shares, found = total[0], total[1:k + 1], total[k + 1:].reshape(k, terms)
        topics = (1 - weight) * topics + weight * (found * likely + 1.0 / k)
        if used:
            prior = adapted_prior(prior, log_shares / used, weight)
    return TopicModel(topics, prior)


def adapted_prior(prior: np.ndarray, log_shares: np.ndarray, weight: float) -> np.ndarray:
    """``prior`` after one Newton step, of size ``weight``, towards the documents' mean logarithmic shares."""
    slope = log_shares - expected_log(prior)
    curve, whole = -trigamma(prior), trigamma(prior.sum())
    shift = (slope / curve).sum() / (1 / whole + (1 / curve).sum())
    moved = prior - weight * (slope - shift) / curve
    return moved if (moved > 0).all() else prior


def topic_shares(model: TopicModel, rows: DataFrame, key: str, column: str = "features") -> DataFrame:
    """``key`` and the share of every topic (``mixture``) of each document; equal shares without any term."""
    k, terms = model.topics.shape
    likely, prior = np.exp(expected_log(model.topics)), model.prior

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, k))]
            for counts in count_blocks(batch, column, terms):
                weights = np.ones((len(counts), k))
                some = counts.any(axis=1)
                weights[some] = infer(counts[some], weights[some], prior, likely)
                found.append(weights / weights.sum(axis=1, keepdims=True))
            shares = np.concatenate(found)
            ends = pa.array(np.arange(len(shares) + 1) * k, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.ListArray.from_arrays(ends, shares.ravel())], [key, "mixture"])

    types = rows.select(key).schema.add("mixture", T.ArrayType(T.DoubleType()))
    return rows.select(key, column).mapInArrow(task, types)


def principal_plane(rows: DataFrame, terms: int, column: str = "features") -> np.ndarray:
    """The first two principal directions of the documents' term counts, as columns."""
    def sums(counts: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(counts)], counts.sum(axis=0), (counts.T @ counts).ravel()])

    total = add_up(rows, column, terms, sums)
    mean = total[1:terms + 1] / total[0]
    return np.linalg.eigh(total[terms + 1:].reshape(terms, terms) / total[0] - np.outer(mean, mean))[1][:, :-3:-1]
