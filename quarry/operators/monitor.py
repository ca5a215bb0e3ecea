"""Drift monitoring: distribution distances and a robust outlier envelope."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def wasserstein(current: DataFrame, baseline: DataFrame, value: str, keys: Sequence[str],
                shared: Sequence[str]) -> DataFrame:
    """First Wasserstein distance between each group of ``current`` (by ``keys``)
    and the ``baseline`` sample with the same ``shared`` keys.

    Both sides are reduced to counts per distinct value first; the ordered
    running sums then run per group over distinct values, not over rows.
    """
    keys, shared = list(keys), list(shared)
    cur = current.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("c"))
    base = baseline.where(F.col(value).isNotNull()).groupBy(*shared, value).agg(
        F.count(F.lit(1)).alias("b"))
    groups = cur.select(*keys).distinct()
    base_for_group = groups.join(base, shared, "inner")
    both = cur.join(base_for_group, [*keys, value], "full").na.fill(0, ["c", "b"])
    w_all = Window.partitionBy(*keys)
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.partitionBy(*keys).orderBy(value)
    cdf = both.select(
        *keys, value, "c",
        (F.sum("c").over(w_run) / F.sum("c").over(w_all)).alias("fc"),
        (F.sum("b").over(w_run) / F.sum("b").over(w_all)).alias("fb"),
        F.lead(value).over(w_next).alias("__next"))
    step = F.coalesce(F.col("__next") - F.col(value), F.lit(0.0)) * F.abs(F.col("fc") - F.col("fb"))
    return cdf.groupBy(*keys).agg(F.sum("c").alias("n"), F.sum(step).alias("distance"))


def _decile_cuts(counts: DataFrame) -> DataFrame:
    """Distinct deciles of each ``feature`` as the sorted array ``cuts``, from counts of distinct numbers.

    Decile i is the smallest number with at least i tenths of the values at or below it.
    """
    ordered = Window.partitionBy("feature").orderBy("number")
    total = F.sum("n").over(Window.partitionBy("feature"))
    reached = lambda rows: F.least(F.floor(10 * rows / total), F.lit(9))
    below = F.sum("n").over(ordered)
    return (counts.withColumn("is_cut", reached(below) > reached(below - F.col("n"))).where("is_cut")
            .groupBy("feature").agg(F.array_sort(F.collect_list("number")).alias("cuts")))


def stability_index(rows: DataFrame, period: str, baseline, numbers: Sequence[str], texts: Sequence[str],
                    floor: float = 0.0001) -> DataFrame:
    """Population stability index of each column per ``period`` against the ``baseline`` period.

    Text columns have a bin for each value, numbers are cut at the baseline's deciles (a number equal to
    a cut belongs below it), and NULL is a bin of its own. Shares are raised to at least ``floor``.
    Returns ``period``, ``feature``, ``n`` and ``psi``, which is NULL without baseline rows.

    Rows are first reduced to counts of distinct values, and everything else runs on those.
    """
    column = lambda name, number, text: F.struct(F.lit(name).alias("feature"), number.cast("double").alias("number"),
                                                 text.cast("string").alias("text"))
    none = F.lit(None)
    features = [column(c, F.col(c), none) for c in numbers] + [column(c, none, F.col(c)) for c in texts]
    counts = (rows.select(period, F.explode(F.array(*features)).alias("f")).groupBy(period, "f.feature", "f.number", "f.text")
              .agg(F.count(F.lit(1)).alias("n")))
    cuts = _decile_cuts(counts.where((F.col(period) == baseline) & F.col("number").isNotNull()))
    number_bin = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda cut: cut < F.col("number")))
    # "=" keeps a NULL apart from every value.
    label = F.coalesce(F.concat(F.lit("="), F.coalesce(F.col("text"), F.when(F.col("number").isNotNull(), number_bin)
                                                       .cast("string"))), F.lit(""))
    binned = (counts.join(cuts, "feature", "left").groupBy(period, "feature", label.alias("bin"))
              .agg(F.sum("n").alias("n")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy(period, "feature"))
    shares = binned.select(period, "feature", "bin", "n", share.alias("share"))
    base = shares.where(F.col(period) == baseline).select("feature", "bin", F.col("share").alias("base"))
    totals = shares.groupBy(period, "feature").agg(F.sum("n").alias("total"))
    bins = totals.join(shares.select("feature", "bin").distinct(), "feature")
    both = bins.join(shares, [period, "feature", "bin"], "left").join(base, ["feature", "bin"], "left")
    p, q = (F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(floor)) for c in ("share", "base"))
    return (both.groupBy(period, "feature")
            .agg(F.first("total").alias("n"), F.count("base").alias("known"), F.sum((p - q) * F.log(p / q)).alias("psi"))
            .select(period, "feature", "n", F.when(F.col("known") > 0, F.col("psi")).alias("psi")))


def _mahalanobis_sq(cols: Sequence[str], mu: np.ndarray, inv: np.ndarray) -> Column:
    diffs = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, mu)]
    terms = []
    for i, di in enumerate(diffs):
        for j, dj in enumerate(diffs):
            terms.append(F.lit(float(inv[i, j])) * di * dj)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def _mean_cov(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.covar_samp(a, b).alias(f"c{i}_{j}") for i, a in enumerate(cols)
             for j, b in enumerate(cols) if j >= i]
    r = df.agg(*aggs).first()
    p = len(cols)
    mu = np.array([r[f"m{i}"] for i in range(p)], dtype=float)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] or 0.0
    return int(r["n"]), mu, cov


def robust_envelope(points: DataFrame, cols: Sequence[str], contamination: float = 0.01,
                    max_steps: int = 20, accuracy: int = 100000):
    """Minimum-covariance-determinant location and scatter by concentration steps,
    and the squared-distance cut-off exceeded by ``contamination`` of the points.

    Each step is one distributed aggregate over the rows with the smallest
    distances (Rousseeuw and Van Driessen's C-step); the driver holds only the
    p-vector and p×p matrix. Returns ``(mu, inverse scatter, cut-off)``.
    """
    points = points.select(*[F.col(c).cast("double").alias(c) for c in cols]).persist()
    n, mu, cov = _mean_cov(points, cols)
    p = len(cols)
    h = (n + p + 1) // 2
    det = np.inf
    for _ in range(max_steps):
        inv = np.linalg.pinv(cov)
        d2 = _mahalanobis_sq(cols, mu, inv)
        t = points.select(d2.alias("d2")).agg(
            F.percentile_approx("d2", h / n, accuracy).alias("t")).first()["t"]
        _, mu_new, cov_new = _mean_cov(points.where(d2 <= t), cols)
        new_det = float(np.linalg.det(cov_new))
        mu, cov = mu_new, cov_new
        if new_det >= det - 1e-12 * abs(det if np.isfinite(det) else 1.0):
            break
        det = new_det
    inv = np.linalg.pinv(cov)
    d2 = _mahalanobis_sq(cols, mu, inv)
    cutoff = points.select(d2.alias("d2")).agg(
        F.percentile_approx("d2", 1 - contamination, accuracy).alias("c")).first()["c"]
    points.unpersist()
    return mu, inv, float(cutoff)


def outlier_flag(cols: Sequence[str], mu, inv, cutoff: float) -> Column:
    return _mahalanobis_sq(cols, mu, inv) > F.lit(cutoff)
