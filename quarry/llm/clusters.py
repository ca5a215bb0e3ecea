"""Clusters of vectors around centroids, assigned exactly by the threshold algorithm.

Components are turned into integers, so sums and distances are exact and do not depend on how rows
are spread over tasks.

Each dimension keeps its centroids in a sorted list. From a vector's value, every list is walked
outward, nearest centroid first, and each centroid that turns up is compared in full. A centroid
that has not turned up yet is at least as far away as the lists' frontiers, so the walk ends when
the sum of their squared distances is greater than the best distance. The lists are all that is sent
to the tasks, and a task returns a sum for each centroid.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

SCALE = 256
#: Vectors that are walked together.
BLOCK = 1024


def integer_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``point``: the components times ``SCALE``, rounded down, of all usable vectors."""
    # Squared distances between components up to this size add up to less than 2**63.
    limit = math.isqrt((2 ** 63 - 1) // dimensions) // 2
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < limit / SCALE))
    return (vectors.where((F.size("embedding") == dimensions) & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), scaled.cast("array<long>").alias("point")))


def first_centroids(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The points whose ids have the smallest hashes, in the order of the hashes."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.orderBy(draw, "point").limit(clusters).select("point").collect()
    return np.array([r.point for r in rows], dtype=np.int64)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; the smaller number on a tie."""
    n, dimensions = points.shape
    count = len(centroids)
    by_value = np.argsort(centroids, axis=0, kind="stable").T  # dimension x place in its list
    values = np.take_along_axis(centroids.T, by_value, axis=1)
    below = np.stack([np.searchsorted(values[d], points[:, d]) for d in range(dimensions)], axis=1) - 1
    above = below + 1
    number, best = np.full(n, count), np.full(n, np.iinfo(np.int64).max)
    met = np.zeros((n, count), dtype=bool)
    active, dimension = np.arange(n), np.arange(dimensions)
    for _ in range(count):
        x, low, high = points[active], below[active], above[active]
        far = np.iinfo(np.int64).max
        down = np.where(low >= 0, x - values[dimension, np.maximum(low, 0)], far)
        up = np.where(high < count, values[dimension, np.minimum(high, count - 1)] - x, far)
        descend = down <= up
        found = by_value[dimension, np.where(descend, low, high)]
        below[active], above[active] = low - descend, high + ~descend
        new = np.zeros((len(active), count), dtype=bool)
        new[np.arange(len(active))[:, None], found] = True
        new &= ~met[active]
        met[active] |= new
        row, centroid = np.nonzero(new)
        distance = np.full((len(active), count), far)
        distance[row, centroid] = ((x[row] - centroids[centroid]) ** 2).sum(axis=1)
        nearest = distance.argmin(axis=1)  # the first, so the smallest number
        distance = distance[np.arange(len(active)), nearest]
        better = (distance < best[active]) | ((distance == best[active]) & (nearest < number[active]))
        number[active[better]], best[active[better]] = nearest[better], distance[better]
        frontier = (np.minimum(down, up) ** 2).sum(axis=1)
        active = active[frontier <= best[active]]
        if not len(active):
            break
    return number, best


def _blocks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Blocks of ids and points with each point's nearest centroid."""
    for batch in batches:
        points = batch["point"].flatten().to_numpy().reshape(-1, centroids.shape[1])
        for start in range(0, batch.num_rows, BLOCK):
            block = points[start:start + BLOCK]
            yield batch["vec_id"][start:start + BLOCK], block, *nearest_centroids(block, centroids)


def _means(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its points, rounded down; one without points stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, block, number, _ in _blocks(batches, centroids):
            np.add.at(sums, number, block)
            counts += np.bincount(number, minlength=len(centroids))
        lists = pa.array(np.column_stack((counts, sums)).tolist(), pa.list_(pa.int64()))
        yield pa.record_batch({"cluster": pa.array(range(len(centroids)), pa.int32()), "sums": lists})

    totals = (points.mapInArrow(add_up, "cluster int, sums array<long>")
              .select("cluster", F.posexplode("sums").alias("at", "value"))
              .groupBy("cluster", "at").agg(F.sum("value").alias("value")).collect())  # clusters x dimensions
    table = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
    for r in totals:
        table[r.cluster, r["at"]] = r.value
    filled = table[:, 0] > 0
    moved = centroids.copy()
    moved[filled] = table[filled, 1:] // table[filled, :1]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64,
                    seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``clusters`` centroids, which move to their means ``rounds`` times.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Returns the vectors with
    ``vec_id``, ``cluster`` and ``distance`` (squared, of the integer components), and the centroids.
    On ties the smaller number wins.

    Vectors that are null, of another length, with null or non-finite components, or too large for
    exact 64-bit distances take no part. Repeated rows count as vectors of their own. With fewer
    vectors than ``clusters``, each starts one. Without any, the result is empty.
    """
    points = materialize(integer_vectors(vectors, dimensions))
    centroids = first_centroids(points, clusters, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _means(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, number, distance in _blocks(batches, centroids):
            yield pa.record_batch({"vec_id": ids, "cluster": pa.array(number, pa.int32()), "distance": pa.array(distance)})
    return points.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def centroid_digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
