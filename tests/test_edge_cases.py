"""Cases that the given tables hide: far queries, open tags, ties, collinear terms, other inputs."""

import numpy as np
import pytest
from quarry.plans import churn, churn_models, listings, weather
from quarry.plans.sql import load
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("name, job", [
    ("host_portfolio", listings.host_portfolio), ("listings_filled", listings.listings_filled),
    ("cohort_retention", churn.cohort_retention)])
def test_job_matches_its_sql(spark, sf001, name, job):
    assert_same(job(spark, sf001), duck(sf001), load(name))


def test_polynomial_fit_is_least_squares(spark, sf001):
    got = {r["name"]: r["value"] for r in weather.weather_polynomial_regression(spark, sf001).collect()}
    train, _ = weather._split_time(weather.clean_from(spark, sf001))
    rows = np.array([tuple(r) for r in train.select(*weather.WIND_FEATURES, "wind_speed").collect()], dtype=float)
    x, y = rows[:, :-1], rows[:, -1]
    x = (x - x.mean(0)) / x.std(0)
    terms = np.column_stack([np.ones(len(x)), x, *(x[:, i] * x[:, j] for i in range(3) for j in range(i, 3))])
    rest = y - terms @ np.linalg.lstsq(terms, y, rcond=None)[0]
    assert got["r2_train"] == pytest.approx(1 - rest @ rest / ((y - y.mean()) ** 2).sum(), abs=1e-8)


def test_a_model_belongs_to_its_training_data(spark, sf001, sf0001):
    small = {r["metric"]: r["value"] for r in churn_models.churn_model_train(spark, sf0001, "two-inputs").collect()}
    large = {r["metric"]: r["value"] for r in churn_models.churn_model_train(spark, sf001, "two-inputs").collect()}
    assert small != large
