"""Univariate feature scores against NumPy, and normal fits of age."""

import math

import numpy as np
import pytest

from quarry.plans import churn, churn_features, churn_stats, weather


def test_f_scores_and_selection(spark, sf0001):
    rows = churn_features.churn_features(spark, sf0001).collect()
    x, churned = np.array([r.features for r in rows]), np.array([r.churn for r in rows])
    want = {}
    for name, column in zip(rows[0].feature_names, x.T):
        parts = [column[churned == c] for c in (0, 1)]
        within = sum(((p - p.mean()) ** 2).sum() for p in parts) / (len(column) - 2)
        between = sum(len(p) * (p.mean() - column.mean()) ** 2 for p in parts)
        want[name] = between / within if within else None
    got = churn_features.churn_select_k_best(spark, sf0001, k=4).orderBy("rank").collect()
    assert {r.feature: r.f for r in got} == pytest.approx(want, rel=1e-6)
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1)) and [r.selected for r in got] == [r["rank"] <= 4 for r in got]
    scores = [r.f for r in got if r.f is not None]
    assert scores == sorted(scores, reverse=True)


def test_age_fits_match_the_ages(spark, sf0001):
    ages = {}
    for r in churn.snapshot_from(spark, sf0001).where("age IS NOT NULL").collect():
        ages.setdefault(r.subscriber_type, []).append(r.age)
    fits = churn_stats.age_normal_fit(spark, sf0001).collect()
    assert {r.subscriber_type for r in fits} == set(ages)
    for r in fits:
        mean, deviation = np.mean(ages[r.subscriber_type]), np.std(ages[r.subscriber_type])
        above = 0.5 * math.erfc((60 - mean) / deviation / math.sqrt(2)) if deviation else None
        assert (r.mu, r.sigma, r.p_fitted) == pytest.approx((mean, deviation, above), abs=1e-6)
        assert r.p_observed == pytest.approx(np.mean([a > 60 for a in ages[r.subscriber_type]]))


def test_weather_sample_is_a_repeatable_tenth(spark, sf001):
    rows, all_rows = weather.weather_sample(spark, sf001).collect(), weather.clean_from(spark, sf001)
    share = len(rows) / all_rows.count()
    assert 0.05 < share < 0.15
    assert set(rows) <= set(all_rows.select(rows[0].__fields__).collect())
    assert sorted(rows) == sorted(weather.weather_sample(spark, sf001).collect())
