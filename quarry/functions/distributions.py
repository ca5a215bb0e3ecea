"""Distribution functions as column expressions.

Spark reduces rows to sufficient statistics first; these expressions then run
on the (small) aggregated result. They call the special functions of Apache
Commons Math, which ships with Spark, through ``reflect``, so no Python worker
is involved. Quantiles are found by bisection inside ``aggregate``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_ERF = "org.apache.commons.math3.special.Erf"


def _d(x) -> Column:
    return (x if isinstance(x, Column) else F.lit(x)).cast("double")


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b), the regularised incomplete beta function."""
    return F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), _d(x), _d(a), _d(b)).cast("double")


def log_gamma(x) -> Column:
    return F.reflect(F.lit(_GAMMA), F.lit("logGamma"), _d(x)).cast("double")


def erfc(x) -> Column:
    return F.reflect(F.lit(_ERF), F.lit("erfc"), _d(x)).cast("double")


def normal_cdf(z) -> Column:
    return F.lit(0.5) * erfc(-_d(z) / F.lit(math.sqrt(2.0)))


def normal_sf(z) -> Column:
    """Upper tail 1 - Phi(z), accurate far into the tail."""
    return F.lit(0.5) * erfc(_d(z) / F.lit(math.sqrt(2.0)))


def t_two_sided_p(t, df) -> Column:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom."""
    t, df = _d(t), _d(df)
    return regularized_beta(df / (df + t * t), df / 2, F.lit(0.5))


def f_sf(f, d1, d2) -> Column:
    """Upper tail of the F distribution."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    return regularized_beta(d2 / (d2 + d1 * f), d2 / 2, d1 / 2)


def beta_quantile(p, a, b, steps: int = 64) -> Column:
    """The ``p`` quantile of Beta(a, b), by bisection of the regularised beta."""
    p, a, b = _d(p), _d(a), _d(b)
    init = F.struct(F.lit(0.0).alias("lo"), F.lit(1.0).alias("hi"))

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2
        below = regularized_beta(mid, a, b) < p
        return F.struct(F.when(below, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(below, acc["hi"]).otherwise(mid).alias("hi"))

    res = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)
    return (res["lo"] + res["hi"]) / 2


def binom_log_pmf(i, n, p) -> Column:
    i, n, p = _d(i), _d(n), _d(p)
    return (log_gamma(n + 1) - log_gamma(i + 1) - log_gamma(n - i + 1)
            + i * F.log(p) + (n - i) * F.log1p(-p))


def binom_cdf(k, n, p) -> Column:
    """P(X <= k) for X ~ Binomial(n, p)."""
    k, n, p = _d(k), _d(n), _d(p)
    return (F.when(k < 0, F.lit(0.0)).when(k >= n, F.lit(1.0))
            .otherwise(regularized_beta(F.lit(1.0) - p, n - k, k + 1)))


def binom_sf(k, n, p) -> Column:
    """P(X > k) for X ~ Binomial(n, p)."""
    k, n, p = _d(k), _d(n), _d(p)
    return (F.when(k < 0, F.lit(1.0)).when(k >= n, F.lit(0.0))
            .otherwise(regularized_beta(p, k + 1, n - k)))


def _bisect_int(lo: Column, hi: Column, pred, steps: int = 64):
    """Smallest integer x in [lo, hi + 1] with pred(x) true, for pred monotone false→true."""
    init = F.struct(lo.cast("long").alias("lo"), (hi + 1).cast("long").alias("hi"))

    def step(acc, _i):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("long")
        go = acc["lo"] < acc["hi"]
        ok = pred(mid)
        return F.struct(
            F.when(go & ~ok, mid + 1).otherwise(acc["lo"]).alias("lo"),
            F.when(go & ok, mid).otherwise(acc["hi"]).alias("hi"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)["lo"]


def binom_test_two_sided(k, n, p, rel_tol: float = 1e-7) -> Column:
    """Exact two-sided binomial test: the total probability of outcomes no more
    likely than ``k``. The pmf is unimodal, so the outcomes on the far side of the
    mode form one tail that bisection finds."""
    k, n, p = _d(k), _d(n), _d(p)
    log_d = binom_log_pmf(k, n, p) + F.lit(math.log1p(rel_tol))
    mean = n * p
    # k below the mean: the far tail is [j, n], j the first x >= ceil(np) with pmf <= d.
    j_up = _bisect_int(F.ceil(mean), n, lambda x: binom_log_pmf(x, n, p) <= log_d)
    p_low = binom_cdf(k, n, p) + binom_sf(j_up - 1, n, p)
    # k above the mean: the far tail is [0, j], j the last x <= floor(np) with pmf <= d.
    j_first_bad = _bisect_int(F.lit(0), F.floor(mean), lambda x: binom_log_pmf(x, n, p) > log_d)
    p_high = binom_cdf(j_first_bad - 1, n, p) + binom_sf(k - 1, n, p)
    res = F.when(k == mean, F.lit(1.0)).when(k < mean, p_low).otherwise(p_high)
    return F.least(res, F.lit(1.0))


def binom_quantile(u, n, p) -> Column:
    """Smallest x with P(X <= x) >= u, for X ~ Binomial(n, p)."""
    u, n, p = _d(u), _d(n), _d(p)
    return _bisect_int(F.lit(0), n - 1, lambda x: binom_cdf(x, n, p) >= u)
