"""Approximate nearest neighbours with a forest of random-projection trees.

Vectors are dealt into blocks by id. A block builds several trees, each of which splits its vectors
at the median of a projection on the line between two of them. A query walks all trees of a block
through one priority queue, nearest split first, until it has seen enough candidates, and these are
reranked by their exact distance. The best of all blocks are merged in Spark.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors indexed, and queries answered, by one task at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 8_000, 20_000


class Forest:
    """Random-projection trees over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, trees: int, leaf: int, seed: int = 0):
        self.normals, self.cuts, self.children, self.leaves = [], [], [], []
        rng = np.random.default_rng(seed)
        self.roots = [self._grow(vectors, np.arange(len(vectors)), leaf, rng) for _ in range(trees)]
        self.normals = np.array(self.normals).reshape(-1, vectors.shape[1])
        self.cuts = np.array(self.cuts)

    def _grow(self, vectors: np.ndarray, rows: np.ndarray, leaf: int, rng) -> int:
        """Add a node for ``rows``: a split's number, or ``~number`` of a leaf."""
        for _ in range(3 if len(rows) > leaf else 0):
            a, b = vectors[rng.choice(rows, 2, replace=False)]
            normal = a - b
            if not (size := np.linalg.norm(normal)):
                continue
            side = vectors[rows] @ (normal := normal / size)
            cut = np.median(side)
            right = side > cut  # equal vectors stay together
            if right.any():
                node = len(self.normals)
                self.normals.append(normal)
                self.cuts.append(cut)
                self.children.append(None)
                self.children[node] = (self._grow(vectors, rows[~right], leaf, rng),
                                       self._grow(vectors, rows[right], leaf, rng))
                return node
        self.leaves.append(rows)
        return ~(len(self.leaves) - 1)

    def candidates(self, query: np.ndarray, wanted: int, total: int) -> np.ndarray:
        """Rows of the leaves nearest to the query, at least ``wanted`` different ones."""
        margins = (self.normals @ query - self.cuts).tolist() if len(self.normals) else []
        queue = [(0.0, root) for root in self.roots]
        seen, count = np.zeros(total, dtype=bool), 0
        while queue and count < wanted:
            distance, node = heapq.heappop(queue)
            while node >= 0:
                left, right = self.children[node]
                margin = margins[node]
                near, far = (right, left) if margin > 0 else (left, right)
                heapq.heappush(queue, (max(distance, abs(margin)), far))
                node = near
            rows = self.leaves[~node]
            count += len(rows) - int(seen[rows].sum())
            seen[rows] = True
        return np.flatnonzero(seen)


def _nearest(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, rows: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``rows`` by exact distance, ties to the smaller id."""
    rows = rows[ids[rows] != query_id]
    distance = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
    if len(rows) > k:
        kept = distance <= np.partition(distance, k - 1)[k - 1]
        rows, distance = rows[kept], distance[kept]
    order = np.lexsort((ids[rows], distance))[:k]
    return ids[rows[order]], distance[order]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    flat = vectors.combine_chunks().flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _one_per_id(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids, ascending, and their vectors. Of the vectors given for one id the smallest is taken,
    compared component by component."""
    table = table.sort_by("vec_id")
    ids, vectors = table["vec_id"].to_numpy(), _matrix(table["embedding"], width)
    if (ids[1:] == ids[:-1]).any():
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, first = np.unique(ids[order], return_index=True)
        vectors = vectors[order[first]]
    return ids, vectors


def _search(k: int, trees: int, leaf: int, share: float):
    def search(points: pa.Table, queries: pa.Table) -> pa.Table:
        asked, found, scores = [], [], []
        if len(points) and len(queries):
            width = points["width"][0].as_py()
            ids, vectors = _one_per_id(points, width)
            forest = Forest(vectors, trees, leaf)
            wanted = max(50 * k, math.ceil(share * len(ids)))
            for query_id, query in zip(*_one_per_id(queries, width)):
                rows = forest.candidates(query, wanted, len(ids))
                near, distance = _nearest(ids, vectors, query_id, query, rows, k)
                asked.append(np.full(len(near), query_id))
                found.append(near)
                scores.append(distance)
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
        return pa.table({"query_id": join(asked, np.int64), "vec_id": join(found, np.int64),
                         "score": join(scores, np.float64)})
    return search


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 10, trees: int = 8,
                    leaf: int = 64, share: float = 0.7) -> DataFrame:
    """The ``k`` nearest other vectors of each query row by Euclidean distance.

    ``embeddings`` has ``vec_id`` (a long) and ``embedding``; ``is_query`` picks the rows that search all
    others. An id that is repeated counts once, so a row delivered twice changes nothing. ``share`` is the part of a block that is reranked at least: vectors
    without clusters need most of it for nine tenths of the true neighbours, clustered ones far less.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties going to the smaller id.
    Null, zero and non-finite vectors, and those with null components, take no part; vectors are
    compared with those of their own length.
    """
    number = F.col("embedding").cast("array<double>")
    whole = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                               F.size("embedding").alias("width"), is_query.alias("asks"))
             .where(whole & F.exists(number, lambda x: x != 0)))
    n, asking = valid.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = max(1, math.ceil(n / BLOCK_VECTORS)), max(1, math.ceil(asking / BLOCK_QUERIES))
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    keys = ["width", "block", "group"]
    points = valid.select("vec_id", "embedding", "width", deal(blocks).alias("block"), every(groups).alias("group"))
    queries = valid.where("asks").select("vec_id", "embedding", "width", deal(groups).alias("group"),
                                         every(blocks).alias("block"))
    points, queries = (side.repartition(blocks * groups, *keys) for side in (points, queries))
    found = points.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        _search(k, trees, leaf, share), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
