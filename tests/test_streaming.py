"""Streams and replays against their batch forms, with a stop and restart."""

from pyspark.sql import functions as F

from quarry.plans import churn
from quarry.plans.predictions import labelled_from
from quarry.session import work_dir
from quarry.streaming import scoring


def _rows(df):
    return sorted(tuple(r) for r in df.select(*churn.SNAPSHOT_COLUMNS).collect())


def test_requests_are_typed_and_faults_named(spark):
    # Made-up requests, some of them deliberately broken.
    rows = [("a", '{"country": "x", "age": 30, "subscriber_type": "s", "num_streams": 5}', None),
            ("b", '{"country": "x", "subscriber_type": "s", "num_streams": 5}', None),
            ("c", '{"age": "old", "subscriber_type": "s", "num_streams": 5}', "mistyped field"),
            ("d", '{"age": 30, "subscriber_type": "s", "num_streams": "many"}', "mistyped field"),
            ("e", '{"age": 30, "num_streams": 5}', "missing field"),
            (None, '{"age": 30, "subscriber_type": "s", "num_streams": 5}', "missing field"),
            ("f", None, "missing field")]
    df = spark.createDataFrame([(i, q) for i, q, _ in rows], "unique_id string, query string") \
        .withColumn("logged_at", F.current_timestamp())
    got = {r["unique_id"]: r["reason"] for r in scoring.typed_requests(df).collect()}
    assert got == {i: reason for i, _, reason in rows}


def test_repeated_requests_are_scored_once(spark, sf0001):
    from quarry.plans import churn_models
    churn_models.train_churn_model(spark, sf0001, "0.1")
    model = churn_models.load_churn_model(spark, "0.1", sf0001)
    work = work_dir(spark, "score-repeats")
    for _ in range(2):
        scoring.write_requests(spark, sf0001, f"{work}/in/{_}", parts=1)
        for q in scoring.start(spark, sf0001, f"{work}/in/*", model, "0.1", f"{work}/scored",
                               f"{work}/bad", f"{work}/checkpoint"):
            q.awaitTermination()
    out = spark.read.parquet(f"{work}/scored")
    sent = scoring.typed_requests(spark.read.parquet(f"{work}/in/0")).where("reason IS NULL")
    assert out.count() == out.select("unique_id").distinct().count() == sent.count() > 0
    assert out.where("(y_proba >= 0.5) <> (y_pred = 1) OR y_proba NOT BETWEEN 0 AND 1").count() == 0
