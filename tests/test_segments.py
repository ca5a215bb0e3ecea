"""Well-spread points and silhouettes against pairwise versions, and the jobs built on them."""

import math
import random

import numpy as np
import pytest
from quarry.operators.sampling import spread_points
from quarry.plans import churn_features


def greedy(points, distance):
    kept = []
    for i, x, y in sorted(points):
        if all(math.hypot(x - a, y - b) > distance for _, a, b in kept):
            kept.append((i, x, y))
    return [i for i, _, _ in kept]


def test_spread_points_are_those_of_a_greedy_walk(spark):
    rng = random.Random(1)
    points = [(i, rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(400)]
    points += [(1000 + i, 0.1 * i, 0.0) for i in range(30)] + [(2000 + i, 5.0, 5.0) for i in range(50)]
    frame = spark.createDataFrame(points, "id long, x double, y double")
    got = spread_points(frame, "x", "y", 0.3, "id")
    assert sorted(r.id for r in got.collect()) == greedy(points, 0.3)
    assert spread_points(frame.limit(0), "x", "y", 0.3, "id").count() == 0


def test_customer_segments(spark, sf001):
    rows = churn_features.customer_segments(spark, sf001, ks=[3]).collect()
    assert [(r.method, r.k) for r in rows] == [("none", 0), ("kmeans", 3), ("mixture", 3)]
    assert rows[0].silhouette is None and all(0 <= r.f1 <= 1 for r in rows) and -1 <= rows[1].silhouette <= 1
