"""Least squares from sufficient statistics.

One aggregate collects the counts, sums and cross-products of the (centred)
features and label per group; the driver then solves a d × d system per group.
The cost is one pass over the rows, and the driver only ever sees d² numbers
per group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sufficient_stats(df: DataFrame, features: Sequence[Column], label: Column,
                     by: Sequence[str | Column] = (), center: Sequence[float] | None = None,
                     label_center: float = 0.0) -> DataFrame:
    """n, Σx, Σy, Σxxᵀ (upper triangle), Σxy and Σy² per group, after centring."""
    xs = [f - F.lit(float(c)) for f, c in zip(features, center or [0.0] * len(features))]
    y = label - F.lit(float(label_center))
    d = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(x).alias(f"sx{i}") for i, x in enumerate(xs)]
    aggs += [F.sum(x * y).alias(f"sxy{i}") for i, x in enumerate(xs)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"sxx{i}_{j}") for i in range(d) for j in range(i, d)]
    return df.groupBy(*by).agg(*aggs)


class Moments:
    """The sums of one group as NumPy arrays."""

    def __init__(self, row, d: int):
        self.n = float(row["n"] or 0)
        self.sy = float(row["sy"] or 0.0)
        self.syy = float(row["syy"] or 0.0)
        self.sx = np.array([row[f"sx{i}"] or 0.0 for i in range(d)], dtype=float)
        self.sxy = np.array([row[f"sxy{i}"] or 0.0 for i in range(d)], dtype=float)
        self.sxx = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                self.sxx[i, j] = self.sxx[j, i] = row[f"sxx{i}_{j}"] or 0.0

    def __sub__(self, other: "Moments") -> "Moments":
        out = object.__new__(Moments)
        for k in ("n", "sy", "syy", "sx", "sxy", "sxx"):
            setattr(out, k, getattr(self, k) - getattr(other, k))
        return out


def solve(m: Moments, alpha: float = 0.0) -> tuple[float, np.ndarray]:
    """Intercept and slopes minimising SSE + alpha·|slopes|² (intercept free).

    With alpha 0 a minimum-norm solution is returned when the slopes are not
    unique; the fitted values are unique either way.
    """
    mx, my = m.sx / m.n, m.sy / m.n
    cxx = m.sxx - m.n * np.outer(mx, mx)
    cxy = m.sxy - m.n * mx * my
    if alpha == 0:
        # Columns of unit variance: otherwise a large-valued column hides a small one's direction.
        scale = np.sqrt(np.maximum(np.diag(cxx), 0))
        scale[scale == 0] = 1.0
        beta = np.linalg.lstsq(cxx / np.outer(scale, scale), cxy / scale, rcond=1e-13)[0] / scale
    else:
        beta = np.linalg.solve(cxx + alpha * np.eye(len(mx)), cxy)
    return float(my - beta @ mx), beta


def sse(m: Moments, intercept: float, beta: np.ndarray) -> float:
    """Σ(y - b0 - bᵀx)² from the sums of a group (for any fitted coefficients)."""
    b0 = intercept
    return float(m.syy - 2 * b0 * m.sy - 2 * beta @ m.sxy + m.n * b0 * b0
                 + 2 * b0 * beta @ m.sx + beta @ m.sxx @ beta)


def predict(features: Sequence[Column], intercept: float, beta: np.ndarray,
            center: Sequence[float] | None = None, label_center: float = 0.0) -> Column:
    c = center or [0.0] * len(features)
    out = F.lit(float(intercept + label_center))
    for f, b, m in zip(features, beta, c):
        out = out + F.lit(float(b)) * (f - F.lit(float(m)))
    return out
