"""Model jobs: laws that must hold whatever the fitted values are."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import logistic_family as lf
from quarry.plans import churn_features as CF
from quarry.plans import churn_models as CM


def test_feature_vector_layout(spark, sf001):
    df = CF.churn_features(spark, sf001)
    r = df.first()
    assert r["feature_names"][:2] == ["age", "num_streams"]
    assert len(r["features"]) == len(r["feature_names"])
    assert all(n.startswith(("age", "num_streams", "country_name=", "subscriber_type="))
               for n in r["feature_names"])
    stats = df.select(F.col("features")[0].alias("a")).agg(F.avg("a"), F.stddev_pop("a")).first()
    assert abs(stats[0]) < 1e-9 and abs(stats[1] - 1) < 1e-9


def test_unseen_level_gives_zeros(spark):
    rows = spark.createDataFrame([(1, "a", 3.0), (2, "b", 5.0)], "id long, c string, v double")
    fp = CF.fit_preprocessor(rows, ["v"], ["c"])
    new = spark.createDataFrame([(3, "z", 4.0), (4, None, 4.0)], "id long, c string, v double")
    out = [r["f"] for r in new.select(fp.array().alias("f")).collect()]
    assert out == [[0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_tree_rules_route_like_the_model(spark, sf001):
    rules = {r["node"]: r for r in CF.churn_decision_tree_rules(spark, sf001).collect()}
    assert all(r["parent"] is None for n, r in rules.items() if n == 0)
    children = [c for r in rules.values() for c in (r["left_child"], r["right_child"]) if c]
    assert sorted(children) == sorted(set(children)) == sorted(n for n in rules if n != 0)
    leaves = sum(r["n_train"] for r in rules.values() if r["feature"] is None)
    assert leaves == rules[0]["n_train"]


def test_family_matches_numpy_newton(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=400) > 0).astype(int)
    rows = [(list(map(float, a)), int(b)) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "x array<double>, y int").withColumn(
        "w", F.array(F.lit(1.0), F.lit(1.0)))
    beta = lf.fit_family(df, [lf.Spec(0.01, "l2"), lf.Spec(0.05, "l1")], 3)
    xs = np.column_stack([np.ones(400), x])
    b = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-xs @ b))
        g = xs.T @ (p - y) / 400 + 0.01 * np.r_[0, b[1:]]
        h = (xs * (p * (1 - p))[:, None]).T @ xs / 400 + 0.01 * np.diag([0, 1, 1, 1])
        b = b - np.linalg.solve(h, g)
    assert beta[:, 0] == pytest.approx(b, abs=1e-6)
    assert np.abs(beta[1:, 1]).sum() < np.abs(beta[1:, 0]).sum()


def test_model_train_and_reuse(spark, sf001):
    first = {r["metric"]: r["value"] for r in CM.churn_model_train(spark, sf001, "t1").collect()}
    again = {r["metric"]: r["value"] for r in CM.churn_model_train(spark, sf001, "t1").collect()}
    assert first == again
    assert first["accuracy"] >= first["majority_share"] - 0.02
    assert first["roc_auc"] >= 0.55
    with pytest.raises(FileNotFoundError, match="not saved"):
        CM.load_churn_model(spark, "no-such-version", sf001)


def test_flip_rate_bounds(spark, sf001):
    rows = CM.flip_rate(spark, sf001, "t1").collect()
    assert rows and all(0 <= r["flipped"] <= r["n"] for r in rows)


def test_training_log_loss_never_rises(spark, sf001):
    rows = sorted(CM.training_log(spark, sf001, 20).collect(), key=lambda r: r["iteration"])
    assert sum(r["best"] for r in rows) == 1
    for a, b in zip(rows, rows[1:]):
        assert b["train_loss"] <= a["train_loss"] + 1e-9


def test_random_search_settings_are_seeded():
    assert CM.draw_settings(20, 3) == CM.draw_settings(20, 3)
    assert all(1e-3 <= c <= 1e3 for _, c, _, _ in CM.draw_settings(20, 3))
