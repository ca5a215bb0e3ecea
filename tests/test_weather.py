"""Weather jobs against reference SQL and NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.evaluation import exact_median
from quarry.plans import churn, weather as W
from quarry.plans.sql import load
from tests.conftest import assert_same, duck

EXACT = ["weather_correlations", "weather_rolling_features", "weather_time_slice",
         "temperature_histogram", "temperature_box_stats", "temperature_density"]


def test_clean_matches_sql(spark, sf001):
    assert_same(W.clean_from(spark, sf001), duck(sf001), load("weather_clean"))


@pytest.mark.parametrize("name", EXACT)
def test_exact_jobs(spark, sf001, name):
    assert_same(getattr(W, name)(spark, sf001), duck(sf001), load(name))


def test_quintiles_match_sql(spark, sf001):
    assert_same(churn.streams_quintile_churn(spark, sf001), duck(sf001),
                load("streams_quintile_churn"))


def _clean_pandas(spark, d):
    return W.clean_from(spark, d).toPandas()


def test_ridge_matches_numpy(spark, sf001):
    pdf = _clean_pandas(spark, sf001)
    train = pdf[pdf.observed_at < "2024-07-01"]
    x = train[W.WIND_FEATURES].to_numpy()
    y = train.wind_speed.to_numpy()
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc + 0.1 * np.eye(3), xc.T @ yc)
    got = {r["name"]: r["value"] for r in W.weather_ridge(spark, sf001).collect()}
    assert got["slope_station_pressure"] == pytest.approx(beta[2], rel=1e-6)
    assert got["intercept"] == pytest.approx(y.mean() - beta @ x.mean(0), rel=1e-6)


def test_pca_matches_numpy(spark, sf001):
    pdf = _clean_pandas(spark, sf001)[W.PCA_MEASURES].to_numpy()
    z = (pdf - pdf.mean(0)) / pdf.std(0, ddof=1)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z.T)))[::-1]
    got = [r["variance"] for r in W.weather_pca(spark, sf001).orderBy("component").collect()]
    assert got == pytest.approx(list(vals), rel=1e-8)


def test_repeated_holdout_law(spark, sf001):
    rows = {r["repeat"]: r for r in W.weather_repeated_holdout(spark, sf001).collect()}
    pdf = _clean_pandas(spark, sf001)
    x = np.column_stack([np.ones(len(pdf)), pdf[W.WIND_FEATURES].to_numpy()])
    y = pdf.wind_speed.to_numpy()
    res = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    assert abs(rows[0]["mse"] - np.mean(res ** 2)) <= 0.1 * np.mean(res ** 2)
    assert len(rows) == 51


def test_split_is_stable_under_repartition(spark, sf001):
    a = W.weather_split(spark, sf001).collect()
    clean = W.clean_from(spark, sf001).repartition(7)
    from quarry.operators.sampling import hash_split
    b = hash_split(clean, [0.8, 0.2], ["train", "test"], W.SEED, ["station", "observed_at"]) \
        .select("station", "observed_at", "split").collect()
    assert sorted(a) == sorted(b)
    n = len(a)
    n_test = sum(r["split"] == "test" for r in a)
    assert abs(n_test - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 1


def test_exact_median_of_many_values_ties_and_outliers(spark):
    values = spark.range(20_001).select((F.pow(F.col("id") / 777, 3) * F.when(F.col("id") % 2 == 0, -1).otherwise(1)).alias("v"))
    odd = values.union(spark.sql("SELECT CAST(NULL AS double) UNION ALL SELECT 1e300D"))
    tied = spark.range(10).select((F.col("id") >= 5).cast("double").alias("v"))
    for df in (values, odd, tied, tied.limit(1)):
        assert exact_median(df, F.col("v")) == df.agg(F.median("v")).first()[0]
    assert exact_median(tied.where("v > 9"), F.col("v")) is None


def test_wind_regression_matches_numpy(spark, sf0001):
    got = {r["metric"]: r["value"] for r in W.weather_wind_regression(spark, sf0001).collect()}
    parts = []
    for part in W._split_time(W.clean_from(spark, sf0001)):
        d = part.select(*W.WIND_FEATURES, "wind_speed").toPandas().to_numpy(float)
        x = d[:, :-1] / np.abs(d[:, :-1]).sum(axis=1, keepdims=True)
        parts.append((np.column_stack([np.ones(len(x)), x]), d[:, -1]))
    (x, y), (x_test, y_test) = parts
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    rest = y_test - x_test @ beta
    assert (got["n_train"], got["n_test"]) == (len(y), len(y_test))
    assert got["r2_train"] == pytest.approx(1 - np.mean((y - x @ beta) ** 2) / y.var(), abs=1e-6)
    assert got["rmse"] == pytest.approx(np.sqrt(np.mean(rest ** 2)), rel=1e-5)
    assert got["median_ae"] == pytest.approx(np.median(np.abs(rest)), rel=1e-4)
