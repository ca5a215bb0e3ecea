"""Many logistic regressions fitted together, one distributed pass per Newton step.

Cross-validation and searches fit dozens of small models that differ only in
their penalty, row weights and training subset. Fitting them one by one costs
one Spark job per optimiser iteration per model. Here every row carries, per
model, whether it trains that model and with what weight; each partition
returns the gradient and Hessian sums of all models over its rows; the driver
adds them and takes one Newton step per model (L2) or solves the penalised
quadratic model by coordinate descent (L1). The driver holds only the models'
coefficients and their (d + 1)² Hessians.

Objective per model: the weighted mean log loss plus ``lam`` times
½|β|² (L2) or |β|₁ (L1), the intercept unpenalised; ``lam = 1 / (C n)``
matches a penalty C on the summed loss.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are multiplied at once; more would not fit the processor's cache.
ROWS = 2048


@dataclass
class Spec:
    lam: float
    penalty: str = "l2"


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35, 35)))


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A column of number arrays of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _designs(batch: pa.RecordBatch, x: str, views) -> list[np.ndarray]:
    """Design matrices (intercept first): one, or one per view when ``x`` holds
    an array of feature arrays."""
    n, column = batch.num_rows, batch[x]
    ones = np.ones((n, 1))
    if views is None:
        return [np.hstack([ones, _matrix(column, n)])]
    nested = _matrix(column.flatten(), n).reshape(n, len(column[0]), -1)
    return [np.hstack([ones, nested[:, v]]) for v in range(nested.shape[1])]


def _groups(m_count: int, views) -> dict[int, list[int]]:
    """The models of each view."""
    groups: dict[int, list[int]] = {}
    for m in range(m_count):
        groups.setdefault(views[m] if views is not None else 0, []).append(m)
    return groups


def _pass(df: DataFrame, beta: np.ndarray, x: str, y: str, w: str, views=None):
    """Sums over all rows of loss, weight, gradient and Hessian for every model."""
    m_count, p = beta.shape[1], beta.shape[0]
    groups = _groups(m_count, views)
    upper = np.triu_indices(p)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        g = np.zeros((p, m_count))
        h = np.zeros((m_count, len(upper[0])))
        loss = np.zeros(m_count)
        sw = np.zeros(m_count)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                mats = _designs(batch, x, views)
                ys = batch[y].to_numpy(zero_copy_only=False).astype(float)[:, None]
                weights = _matrix(batch[w], batch.num_rows)
                for view, models in groups.items():
                    xs, ws = mats[view], weights[:, models]
                    eta = xs @ beta[:, models]
                    prob = _sigmoid(eta)
                    loss[models] += (ws * (np.logaddexp(0.0, eta) - ys * eta)).sum(0)
                    sw[models] += ws.sum(0)
                    g[:, models] += xs.T @ (ws * (prob - ys))
                    # The products of two features serve the Hessians of all models.
                    h[models] += (ws * prob * (1 - prob)).T @ (xs[:, upper[0]] * xs[:, upper[1]])
        full = np.zeros((m_count, p, p))
        full[:, upper[0], upper[1]] = full[:, upper[1], upper[0]] = h
        yield pa.RecordBatch.from_pydict({"sums": [np.concatenate([loss, sw, g.ravel(), full.ravel()]).tobytes()]})

    # Partitions add up in a tree of tasks, so the driver receives a few sums at any data size.
    parts = df.select(x, y, w).mapInArrow(run, "sums binary").rdd
    sums = parts.map(lambda r: np.frombuffer(r["sums"])).treeReduce(np.add)
    loss, sw, g, h = np.split(sums, np.cumsum([m_count, m_count, p * m_count]))
    return loss, sw, g.reshape(p, m_count), h.reshape(m_count, p, p)


def _l1_step(beta, g, h, lam, sweeps=100):
    z = beta.copy()
    p = len(beta)
    for _ in range(sweeps):
        for j in range(p):
            if h[j, j] <= 0:
                continue
            rest = g[j] + h[j] @ (z - beta) - h[j, j] * (z[j] - beta[j])
            u = h[j, j] * beta[j] - rest
            if j == 0:
                z[j] = u / h[j, j]
            else:
                z[j] = np.sign(u) * max(abs(u) - lam, 0.0) / h[j, j]
    return z


def fit_family(df: DataFrame, specs: Sequence[Spec], dim: int, x: str = "x", y: str = "y",
               w: str = "w", iterations: int = 25, tol: float = 1e-9,
               views: Sequence[int] | None = None) -> np.ndarray:
    """Fit every model; ``w`` is an array column with one weight per model (0 = not
    a training row of that model). With ``views``, ``x`` holds one feature array
    per view (all of length ``dim``) and model m uses view ``views[m]``.
    Returns coefficients, shape (dim + 1, models), intercept first."""
    m_count = len(specs)
    beta = np.zeros((dim + 1, m_count))
    best_obj = np.full(m_count, np.inf)
    prev = beta.copy()
    data = df.select(x, y, w).persist()
    for _ in range(iterations):
        loss, sw, g, h = _pass(data, beta, x, y, w, views)
        obj = np.zeros(m_count)
        new = beta.copy()
        for m, spec in enumerate(specs):
            n = max(sw[m], 1e-12)
            b = beta[:, m]
            pen = 0.5 * np.sum(b[1:] ** 2) if spec.penalty == "l2" else np.sum(np.abs(b[1:]))
            obj[m] = loss[m] / n + spec.lam * pen
            if obj[m] > best_obj[m] + 1e-12:
                new[:, m] = (prev[:, m] + b) / 2
                continue
            best_obj[m] = obj[m]
            prev[:, m] = b
            gm, hm = g[:, m] / n, h[m] / n
            if spec.penalty == "l2":
                d = np.eye(dim + 1) * spec.lam
                d[0, 0] = 0.0
                step = np.linalg.lstsq(hm + d + 1e-12 * np.eye(dim + 1), gm + d @ b, rcond=None)[0]
                new[:, m] = b - step
            else:
                new[:, m] = _l1_step(b, gm, hm, spec.lam)
        moved = np.max(np.abs(new - beta)) if m_count else 0.0
        beta = new
        if moved < tol:
            break
    data.unpersist()
    return beta


def confusion_by_model(df: DataFrame, beta: np.ndarray, masks: str, x: str = "x", y: str = "y",
                       views: Sequence[int] | None = None) -> np.ndarray:
    """2 × 2 confusion counts per model over the rows its mask marks,
    shape (models, true, predicted)."""
    m_count = beta.shape[1]
    groups = _groups(m_count, views)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = np.zeros((m_count, 2, 2))
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                mats = _designs(batch, x, views)
                ys = batch[y].to_numpy(zero_copy_only=False).astype(int)[:, None]
                marked = _matrix(batch[masks], batch.num_rows).astype(bool)
                for view, models in groups.items():
                    pred = mats[view] @ beta[:, models] > 0
                    for true in (0, 1):
                        rows = marked[:, models] & (ys == true)
                        c[models, true, 0] += (rows & ~pred).sum(0)
                        c[models, true, 1] += (rows & pred).sum(0)
        yield pa.RecordBatch.from_pydict({"c": [c.ravel().tolist()]})

    rows = df.select(x, y, masks).mapInArrow(run, "c array<double>").collect()
    return np.sum([np.array(r["c"]) for r in rows], axis=0).reshape(m_count, 2, 2)


def scores_from_confusion(c: np.ndarray) -> dict[str, float]:
    n = c.sum()
    acc = (c[0, 0] + c[1, 1]) / n if n else 0.0
    f1w = 0.0
    for k in (0, 1):
        tp, fp, fn = c[k, k], c[1 - k, k], c[k, 1 - k]
        p = tp / (tp + fp) if tp + fp else 0.0
        r = tp / (tp + fn) if tp + fn else 0.0
        f1w += (2 * p * r / (p + r) if p + r else 0.0) * (tp + fn)
    return {"accuracy": float(acc), "weighted_f1": float(f1w / n) if n else 0.0}


def mask_array(conds: Sequence) -> F.Column:
    return F.array(*[c.cast("boolean") for c in conds])


def weight_array(weights: Sequence) -> F.Column:
    return F.array(*[w.cast("double") for w in weights])
