"""Clusters against distances to all centroids."""

import hashlib

import numpy as np
import pytest

from quarry.llm import clusters


def brute_force(points, centroids):
    distance = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


@pytest.mark.parametrize("dimensions, spread", [(1, 3), (2, 4), (8, 2), (64, 300), (3, 100_000)])
def test_nearest_centroids_match_all_distances(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    for count in (1, 2, 17):  # small spreads give many ties and equal centroids
        centroids = rng.integers(-spread, spread, (count, dimensions))
        points = np.concatenate((rng.integers(-spread, spread, (500, dimensions)), centroids))
        number, best = clusters.nearest_centroids(points, centroids)
        want = brute_force(points, centroids)
        assert (number == want[0]).all() and (best == want[1]).all()


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 4)))]
    rows += [(300 + i, rows[0][1]) for i in range(100)]  # many copies of one vector
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [None] * 4), (904, [float("inf")] * 4), (905, [1e30] * 4)]
    points = np.array([np.floor(256 * np.array(v)) for _, v in rows]).astype(np.int64)
    digest = lambda row: hashlib.sha256(f"2:{row[0]}".encode()).hexdigest()
    want = points[sorted(range(len(rows)), key=lambda k: digest(rows[k]))[:12]]
    for _ in range(3):
        number, _ = brute_force(points, want)
        want = np.array([points[number == c].sum(axis=0) // max((number == c).sum(), 1) if (number == c).any() else want[c]
                         for c in range(12)])
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd],
                                  "vec_id long, embedding array<double>, cluster int, point string")
    placed, centroids = clusters.cluster_vectors(frame, clusters=12, rounds=3, dimensions=4)
    number, best = brute_force(points, want)
    assert (centroids == want).all()
    assert sorted(map(tuple, placed.collect())) == [(i, number[i], best[i]) for i in range(len(rows))]


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5]), (2, [0.5]), (3, [9.0])], "vec_id long, embedding array<double>")
    placed, centroids = clusters.cluster_vectors(frame, dimensions=1)
    assert len(centroids) == 3 and {r.distance for r in placed.collect()} == {0}
    assert clusters.cluster_vectors(frame.limit(0), dimensions=1)[0].count() == 0
