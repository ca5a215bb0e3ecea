"""Statistical tests checked against brute-force calculations on small built inputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions import distributions as D


def _t_two_sided(t, df):
    xs = np.linspace(0.0, abs(t), 200001)
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    ys = c * (1 + xs * xs / df) ** (-(df + 1) / 2)
    return 1.0 - 2.0 * np.trapezoid(ys, xs)


def _binom_pmf(i, n, p):
    return math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                    + i * math.log(p) + (n - i) * math.log(1 - p))


def test_beta_quantile_inverts_cdf(spark):
    df = spark.createDataFrame([(0.025, 3.0, 8.0), (0.5, 2.0, 3.0), (0.975, 40.0, 12.0)],
                               "p double, a double, b double")
    rows = df.select("p", "a", "b", D.beta_quantile(F.col("p"), F.col("a"), F.col("b"))
                     .alias("q")).collect()
    for r in rows:
        xs = np.linspace(0, r["q"], 200001)
        dens = xs ** (r["a"] - 1) * (1 - xs) ** (r["b"] - 1)
        norm = math.exp(math.lgamma(r["a"]) + math.lgamma(r["b"]) - math.lgamma(r["a"] + r["b"]))
        assert np.trapezoid(dens, xs) / norm == pytest.approx(r["p"], abs=1e-6)
