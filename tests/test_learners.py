"""Learners on problems with a known answer, and churn model jobs against direct computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.plans import churn_models
from quarry.plans.churn_features import feature_rows
from quarry.plans.churn_sampling import churn_labelled


def test_batch_scores_are_the_models_own(spark, sf0001):
    scored = {r.customer_id: r for r in churn_models.churn_batch_score(spark, sf0001).collect()}
    model = churn_models.load_churn_model(spark, "0.1", sf0001)
    direct = churn_models.score_requests(model, churn_labelled(spark, sf0001)).collect()
    assert len(scored) == len(direct) == len({r.unique_id for r in scored.values()})
    for r in direct:
        assert scored[r.customer_id].y_proba == pytest.approx(r.y_proba)
        assert scored[r.customer_id].y_pred == int(r.y_proba >= 0.5)


def test_neighbour_votes_match_brute_force(spark, sf0001):
    rows = feature_rows(spark, sf0001)[0].select("customer_id", "features", "churn").collect()
    test, train = ([r for r in rows if (r.customer_id % 4 == 0) == asked] for asked in (True, False))
    points = np.array([r.features for r in train])
    correct = dict.fromkeys(range(1, 6), 0)
    for r in test:
        # Added up in the order of the features, as ties depend on the last digit.
        distance = np.sqrt(np.cumsum((points - np.array(r.features)) ** 2, axis=1)[:, -1])
        near = sorted(zip(distance, (t.customer_id for t in train), (t.churn for t in train)))
        for k in correct:
            correct[k] += int(2 * sum(c for _, _, c in near[:k]) > k) == r.churn
    got = churn_models.churn_knn(spark, sf0001, max_k=5).collect()
    assert {r.k: r.correct for r in got} == correct and {r.n_test for r in got} == {len(test)}


def test_flip_rate_matches_scoring_each_country(spark, sf0001):
    model = churn_models.load_churn_model(spark, "0.1", sf0001)
    rows = churn_labelled(spark, sf0001).where("country_name IS NOT NULL").cache()
    label = lambda frame: {r.customer_id: r.y_pred for r in churn_models.score_requests(model, frame).collect()}
    home, old = {r.customer_id: r.country_name for r in rows.collect()}, label(rows)
    got = {(r.from_country, r.to_country): (r.n, r.flipped) for r in churn_models.flip_rate(spark, sf0001).collect()}
    want = {}
    for country in set(home.values()):
        new = label(rows.withColumn("country_name", F.lit(country)))
        for start in set(home.values()) - {country}:
            moved = [i for i in home if home[i] == start]
            want[start, country] = (len(moved), sum(new[i] != old[i] for i in moved))
    assert got == want


def test_countries_are_imputed_only_where_missing(spark, sf0001):
    known = {r.customer_id: r.country_name for r in churn_labelled(spark, sf0001).collect()}
    rows = churn_models.country_impute_by_model(spark, sf0001, cs=(1.0,)).collect()
    assert sorted(r.customer_id for r in rows) == sorted(known)
    for r in rows:
        assert r.imputed == (known[r.customer_id] is None)
        assert r.country_name in set(known.values()) - {None} if r.imputed else r.country_name == known[r.customer_id]
