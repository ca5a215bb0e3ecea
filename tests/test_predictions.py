"""Prediction-log jobs against their reference SQL, and properties of the rest."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import predictions as P
from quarry.plans.sql import load
from tests.conftest import assert_same, duck

EXACT = ["confusion_matrix", "classification_report", "prediction_accuracy",
         "prediction_log_loss", "prediction_roc_auc", "misclassified", "model_version_changes",
         "metric_impact"]


def test_parse_matches_sql(spark, sf001):
    assert_same(P.parsed_from(spark, sf001), duck(sf001), load("prediction_log_parse"))


def test_quarantine_holds_every_unreadable_row(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/prediction_log.parquet")
    q = P.quarantine(raw)
    assert q.count() > 0
    assert q.where(F.col("reason").isNull()).count() == 0


def test_append_is_idempotent(spark, sf001, tmp_path):
    parsed = P.parsed_from(spark, sf001)
    table = str(tmp_path / "log")
    first = P.append_log(spark, parsed, table)
    again = P.append_log(spark, parsed, table)
    assert first == parsed.count() and again == 0
    assert spark.read.parquet(table).count() == first


def test_wasserstein_of_january_is_zero(spark, sf001):
    rows = P.feature_drift_wasserstein(spark, sf001).where("month = 1").collect()
    assert rows and all(r["distance"] == 0 for r in rows)


def test_outlier_share_of_baseline_near_contamination(spark, sf001):
    jan = P.outlier_rate_drift(spark, sf001).where("month = 1").first()
    assert 0.005 <= jan["outlier_share"] <= 0.02


def test_resampled_batches_have_exact_class_counts(spark, sf001):
    df = P.drift_resample_batches(spark, sf001, n=200)
    counts = {(r["batch"], r["y_true"]): r["count"]
              for r in df.groupBy("batch", "y_true").count().collect()}
    for b, p in enumerate([0.1, 0.3, 0.5, 0.7, 0.9], start=1):
        assert counts[(b, 1)] == round(p * 200)
        assert counts[(b, 0)] == round((1 - p) * 200)


def test_log_partitions_match_sql(spark, sf001):
    assert_same(P.prediction_log_write(spark, sf001), duck(sf001), load("prediction_log_write"))


def test_drift_report_follows_its_definition(spark, sf001):
    got = {r["month"]: r for r in P.drift_report(spark, sf001).collect()}
    lab = P.labelled_from(spark, sf001).where("year = 2024").select("month", "y_true", "y_pred").toPandas()
    sent = P.parsed_from(spark, sf001).where("year = 2024").select("month", "y_pred").toPandas()
    f1 = {}
    for month, g in lab.groupby("month"):
        total = 0.0
        for c in set(g.y_true) | set(g.y_pred):
            hit = ((g.y_true == c) & (g.y_pred == c)).sum()
            total += 2 * hit / ((g.y_true == c).sum() + (g.y_pred == c).sum()) * (g.y_true == c).sum()
        f1[month] = total / len(g)
    assert set(got) == set(sent.month)
    for month, r in got.items():
        mine = sent[sent.month == month]
        assert r["n"] == len(mine)
        assert r["share_pred_churn"] == pytest.approx((mine.y_pred == 1).mean())
        assert r["weighted_f1"] == pytest.approx(f1[month])
        assert r["f1_drop"] == pytest.approx(f1[1] - f1[month])
        assert r["alert"] == (f1[1] - f1[month] > 0.1)
    assert got[1]["distance_pooled"] == 0


def test_stability_index_matches_numpy(spark, sf001):
    rows = P.parsed_from(spark, sf001).where("year = 2024").select("month", "age", "num_streams", "country", "subscriber_type").collect()
    for r in P.request_feature_psi(spark, sf001).collect():
        values = {m: [x[r.feature] for x in rows if x.month == m] for m in (1, r.month)}
        bins = lambda v: v
        if r.feature in ("age", "num_streams"):
            base = sorted(v for v in values[1] if v is not None)
            cuts = sorted({base[-(-i * len(base) // 10) - 1] for i in range(1, 10)})
            bins = lambda v: None if v is None else sum(c < v for c in cuts)
        counts = {m: Counter(map(bins, v)) for m, v in values.items()}
        share = lambda m, b: max(counts[m][b] / len(values[m]), 0.0001)
        want = sum((share(r.month, b) - share(1, b)) * np.log(share(r.month, b) / share(1, b)) for b in {**counts[1], **counts[r.month]})
        assert r.n == len(values[r.month]) and r.psi == pytest.approx(want, abs=1e-9)
        assert r.month != 1 or r.psi == 0


def test_stability_index_without_a_baseline(spark):
    frame = spark.createDataFrame([(2, 1, None), (2, None, "a")], "month int, age int, country string")
    got = P.stability_index(frame, "month", 1, ["age"], ["country"]).collect()
    assert sorted((r.feature, r.n, r.psi) for r in got) == [("age", 2, None), ("country", 2, None)]
