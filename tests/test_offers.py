"""The smallest change that turns a churn prediction, against scoring every possible change."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import churn_models, churn_offers
from quarry.plans.churn_sampling import churn_labelled


def test_smallest_changes_match_a_search_of_all_changes(spark, sf0001):
    rows = {(r.customer_id, r.feature): r for r in churn_offers.churn_smallest_change(spark, sf0001).collect()}
    model = churn_models.load_churn_model(spark, "0.1", sf0001)
    customers = churn_labelled(spark, sf0001).select("customer_id", *churn_models.MODEL_COLUMNS).cache()
    old = {r.customer_id: r for r in churn_models.score_requests(model, customers).collect()}
    leaving = {i for i, r in old.items() if r.y_proba >= 0.5}
    assert leaving and set(rows) == {(i, f) for i in leaving for f in ("num_streams", "subscriber_type")}

    plays = range(min(r.num_streams for r in old.values()), max(r.num_streams for r in old.values()) + 1)
    plans = sorted({r.subscriber_type for r in old.values()})
    every = lambda column, values: churn_models.score_requests(model, customers.where(
        F.col("customer_id").isin(leaving)).withColumn(column, F.explode(F.array(*map(F.lit, values))))).collect()
    best = {}
    for column, values in (("num_streams", plays), ("subscriber_type", plans)):
        for r in every(column, values):
            if r.y_proba < 0.5:
                key = (r.customer_id, column)
                cost = abs(r[column] - old[r.customer_id][column]) if column == "num_streams" else r.y_proba
                best[key] = min(best.get(key, (float("inf"),)), (cost, r[column], r.y_proba))
    assert best
    for (customer, feature), row in rows.items():
        assert row.old_value == str(old[customer][feature])
        assert row.old_proba == pytest.approx(old[customer].y_proba)
        _, value, proba = best.get((customer, feature), (None, None, None))
        assert row.new_value == (None if value is None else str(value))
        assert row.new_proba == (None if proba is None else pytest.approx(proba))


def test_missing_model_version_is_named(spark, sf0001):
    with pytest.raises(FileNotFoundError, match="'never-trained'"):
        churn_offers.churn_smallest_change(spark, sf0001, "never-trained")
