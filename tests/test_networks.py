"""Regression networks: gradients, training on planted data, and the price job."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform
from quarry.operators import networks as N
from quarry.plans import listings


@pytest.mark.parametrize("layers", [1, 3])
def test_gradient_matches_finite_differences(layers):
    rng = np.random.default_rng(layers)
    x, y = rng.normal(size=(30, 4)), rng.normal(size=30)
    member = rng.random((30, 3)) < 0.7
    weights = N.initial_weights(N.Variant("n", layers, 1, width=5), 4, 3, seed=1)
    loss, slopes = N.gradient(weights, x, y, member)
    want = [sum((N.forward(weights, x)[-1][r, i, 0] - y[i]) ** 2 for i in range(30) if member[i, r]) for r in range(3)]
    assert np.allclose(loss, want)
    for k, slope in enumerate(slopes):
        for _ in range(10):
            at = tuple(rng.integers(0, n) for n in weights[k].shape)
            moved = []
            for step in (1e-6, -1e-6):
                changed = [w.copy() for w in weights]
                changed[k][at] += step
                moved.append(N.gradient(changed, x, y, member)[0][at[0]])
            assert slope[at] == pytest.approx((moved[0] - moved[1]) / 2e-6, rel=1e-3, abs=1e-5)


def test_a_layer_of_fifty_networks_fits_in_a_cache():
    rows = np.zeros((N.BLOCK, 9))
    layers = N.forward(N.initial_weights(N.Variant("n", 1, 1), 9, repeats=50, seed=1), rows)
    assert layers[1].nbytes <= 2 << 20


def test_networks_learn_a_bent_line_alike_on_any_partitioning(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 2))
    rows = [(i, v.tolist(), float(abs(v[0]) - v[1] + 3)) for i, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "id long, x array<double>, y double").withColumn(
        "train", F.array(*[uniform(r, "id") < 0.7 for r in range(3)]))
    variants = [N.Variant("long", 1, 60), N.Variant("short", 1, 5)]
    errors = [N.repeated_holdout_errors(frame.repartition(n), variants, x.mean(axis=0), x.std(axis=0), 3, 7, rate=0.1) for n in (1, 5)]
    variance = np.var([r[2] for r in rows])
    assert (errors[0]["long"] < 0.3 * variance).all() and (errors[0]["long"] < errors[0]["short"]).all()
    assert np.allclose(errors[0]["long"], errors[1]["long"], rtol=1e-6)


def test_price_networks_beat_the_mean(spark, sf001):
    rows = {r.variant: r for r in listings.listing_price_network(spark, sf001, repeats=8).collect()}
    assert {v: (r.hidden_layers, r.epochs) for v, r in rows.items()} == {"A": (1, 50), "B": (1, 50), "C": (1, 100), "D": (3, 50)}
    assert all(rows[v].mean_mse < rows[v].target_variance for v in "BCD") and rows["B"].std_mse > 0
