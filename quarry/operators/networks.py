"""Many small regression networks trained together, one pass over the rows for each epoch.

Repeated holdouts train the same network dozens of times on different rows. Here every row says
which repeats it trains, and a task returns the gradient sums of all networks over its rows. Spark
adds them up in a tree of tasks, and the driver, which holds only the weights, takes one Adam step
for each network. Results do not depend on how rows are spread over tasks, but for rounding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Rows that a task takes at once; the activations of all networks over them fit in a processor's cache.
BLOCK = 256


@dataclass(frozen=True)
class Variant:
    """Networks of one shape, one for each repeat: ReLU layers of ``width`` nodes, one linear output."""

    name: str
    hidden_layers: int
    epochs: int
    standardised: bool = True
    width: int = 10


def initial_weights(variant: Variant, inputs: int, repeats: int, seed: int, level: float = 0.0) -> list[np.ndarray]:
    """Weights and biases in turn, each with one slice for each repeat.

    The small last layer makes the first predictions nearly ``level``, so training starts near the
    best constant.
    """
    rng = np.random.default_rng(seed)
    sizes = [inputs, *[variant.width] * variant.hidden_layers, 1]
    out = []
    for a, b in zip(sizes, sizes[1:]):
        out += [rng.normal(0.0, np.sqrt(2.0 / a), (repeats, a, b)), np.zeros((repeats, 1, b))]
    out[-2] *= 0.1
    out[-1] += level
    return out


def forward(weights: Sequence[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    """Activations of every layer (repeat x row x node); the last one is the prediction."""
    layers = [np.broadcast_to(x, (len(weights[0]), *x.shape))]
    for at in range(0, len(weights), 2):
        z = layers[-1] @ weights[at]
        z += weights[at + 1]
        layers.append(np.maximum(z, 0.0, out=z) if at + 2 < len(weights) else z)
    return layers


def gradient(weights: Sequence[np.ndarray], x: np.ndarray, y: np.ndarray, member: np.ndarray
             ) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each repeat's sum of squared errors over its ``member`` rows (row x repeat), and its gradient."""
    layers = forward(weights, x)
    error = (layers[-1][:, :, 0] - y) * member.T
    slope, out = 2.0 * error[:, :, None], []
    for at in range(len(weights) - 2, -1, -2):
        below = layers[at // 2]
        out = [below.transpose(0, 2, 1) @ slope, slope.sum(axis=1, keepdims=True), *out]
        if at:  # nothing is learnt below the first layer
            slope = slope @ weights[at].transpose(0, 2, 1)
            slope *= below > 0
    return (error ** 2).sum(axis=1), out


def _sums(rows: DataFrame, networks: list[tuple[list[np.ndarray], np.ndarray, np.ndarray]], test: bool
          ) -> list[list[np.ndarray]]:
    """For each variant: member rows and squared errors of each repeat, then (in training) gradients."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in batches:
            for start in range(0, len(frame), BLOCK):
                part = frame.iloc[start:start + BLOCK]
                x, y = np.stack(part["x"].to_numpy()), part["y"].to_numpy(float)
                member = np.stack(part["train"].to_numpy()).astype(bool) ^ test
                sums = []
                for weights, mean, deviation in networks:
                    loss, slopes = gradient(weights, (x - mean) / deviation, y, member)
                    sums += [member.sum(axis=0), loss, *([] if test else slopes)]
                flat = np.concatenate([np.ravel(s) for s in sums])
                total = flat if total is None else total + flat
        if total is not None:
            yield pd.DataFrame({"sums": [total.tobytes()]})

    flat = (rows.select("x", "y", "train").mapInPandas(add_up, "sums binary").rdd
            .map(lambda r: np.frombuffer(r["sums"])).treeReduce(np.add))
    out, at = [], 0
    for weights, _, _ in networks:
        repeats = len(weights[0])
        shapes = [(repeats,), (repeats,), *([] if test else [w.shape for w in weights])]
        ends = at + np.cumsum([int(np.prod(s)) for s in shapes])
        out.append([part.reshape(shape) for part, shape in zip(np.split(flat[at:ends[-1]], ends[:-1] - at), shapes)])
        at = ends[-1]
    return out


def repeated_holdout_errors(rows: DataFrame, variants: Sequence[Variant], mean: np.ndarray, deviation: np.ndarray,
                            repeats: int, seed: int, level: float = 0.0, rate: float = 0.02) -> dict[str, np.ndarray]:
    """Mean squared test error of each variant's networks, one for each repeat.

    ``rows`` has the inputs ``x`` (array), the target ``y`` and ``train``, an array with one flag for each
    repeat; the rows without a repeat's flag are its test rows. ``mean`` and ``deviation`` standardise the inputs,
    and ``level`` is the target's mean. A repeat without test rows gives NaN.
    """
    plain = np.zeros_like(mean), np.ones_like(deviation)
    scales = [(mean, np.where(deviation > 0, deviation, 1.0)) if v.standardised else plain for v in variants]
    weights = [initial_weights(v, len(mean), repeats, seed + i, level) for i, v in enumerate(variants)]
    first = [[np.zeros_like(w) for w in ws] for ws in weights]
    second = [[np.zeros_like(w) for w in ws] for ws in weights]
    for epoch in range(1, max(v.epochs for v in variants) + 1):
        active = [i for i, v in enumerate(variants) if epoch <= v.epochs]
        for i, (count, _, *slopes) in zip(active, _sums(rows, [(weights[i], *scales[i]) for i in active], test=False)):
            step = rate * (1 - (epoch - 1) / variants[i].epochs)
            for k, slope in enumerate(slopes):
                slope = slope / np.maximum(count, 1)[:, None, None]
                first[i][k] = 0.9 * first[i][k] + 0.1 * slope
                second[i][k] = 0.999 * second[i][k] + 0.001 * slope ** 2
                momentum, spread = first[i][k] / (1 - 0.9 ** epoch), second[i][k] / (1 - 0.999 ** epoch)
                weights[i][k] = weights[i][k] - step * momentum / (np.sqrt(spread) + 1e-8)
    scores = _sums(rows, [(w, *s) for w, s in zip(weights, scales)], test=True)
    return {v.name: np.where(count > 0, loss / np.maximum(count, 1), np.nan) for v, (count, loss) in zip(variants, scores)}
