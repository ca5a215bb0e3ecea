"""What the churn model jobs read, store and run at a time."""

import threading
from pyspark.sql import functions as F

from quarry.operators import logistic_family
from quarry.plans import churn_models
from quarry.plans.churn_features import feature_rows
from quarry.session import together


def test_independent_calls_run_at_a_time_and_keep_their_order(spark):
    met = threading.Barrier(2)

    def call(name):
        met.wait(timeout=30)
        return name

    assert together(spark, [lambda: call("a"), lambda: call("b")]) == ["a", "b"]


def test_feature_rows_do_not_read_the_play_events_again(spark, sf0001):
    assert feature_rows(spark, sf0001)[0].inputFiles() == []


def test_learning_curve_stores_each_customer_once(spark, sf0001, monkeypatch):
    fit, sizes = logistic_family.fit_family, []

    def counted(df, *args, **kwargs):
        sizes.append(df.count())
        return fit(df, *args, **kwargs)

    monkeypatch.setattr(logistic_family, "fit_family", counted)
    curve = churn_models.churn_learning_curve(spark, sf0001).orderBy("fraction").collect()
    assert sizes == [feature_rows(spark, sf0001)[0].count()]
    assert [r.n_train for r in curve] == sorted({r.n_train for r in curve}) and len(curve) == 6


def test_wide_rows_of_cross_validation_are_dealt_over_tasks_by_their_number(spark, sf0001, monkeypatch):
    fit, parts = logistic_family.fit_family, []

    def counted(df, *args, **kwargs):
        parts.append(df.rdd.getNumPartitions())
        return fit(df, *args, **kwargs)

    monkeypatch.setattr(logistic_family, "fit_family", counted)
    monkeypatch.setattr(churn_models, "WIDE_ROWS", 20)
    train = feature_rows(spark, sf0001)[0].where("split = 'train'").withColumn("fold", F.col("customer_id") % 2)
    churn_models._cv_scores(train, 2, [1.0])
    assert parts == [train.count() // 20]
