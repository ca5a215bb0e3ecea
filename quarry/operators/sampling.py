"""Sampling, splitting and rebalancing with repeatable, partition-independent draws.

Randomness comes from a seeded hash of each row's key (``functions.hashing``).
Exact per-class counts need row positions; ``dense_index`` gives them without
a single-task window: rows are cut into range buckets of their order, a
one-row-per-bucket count supplies each bucket's offset, and positions inside a
bucket come from a window over that bucket alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform
from quarry.operators.windows import bucketed_prefix_sum
from quarry.session import materialize

#: Range buckets per group used for positions; each bucket is ranked in its own task.
BUCKETS = 4096
#: Draws with replacement that one row unfolds into.
DRAW_BLOCK = 1 << 13


def dense_index(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                name: str = "__idx") -> DataFrame:
    """Add the 0-based position of each row within its ``keys`` group by ``order``.

    ``order`` must be total and ``bucket`` non-decreasing in it.
    """
    one = df.withColumn("__one", F.lit(1))
    out = bucketed_prefix_sum(one, keys, order, ["__one"], bucket)
    return out.withColumnRenamed("__one_before", name).drop("__one")


def with_draw(df: DataFrame, seed: int, key: Sequence[str], name: str = "__u") -> DataFrame:
    return df.withColumn(name, uniform(seed, *key))


def random_index(df: DataFrame, keys: Sequence[str], row_key: Sequence[str], seed: int,
                 name: str = "__idx") -> DataFrame:
    """A random permutation position within each group, from a seeded hash."""
    u = with_draw(df, seed, row_key)
    bucket = F.floor(F.col("__u") * BUCKETS)
    return dense_index(u, keys, ["__u", *row_key], bucket, name)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: Sequence[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by its key."""
    return df.where(uniform(seed, *key) < F.lit(fraction))


def hash_split(df: DataFrame, weights: Sequence[float], names: Sequence[str], seed: int,
               key: Sequence[str], col: str = "split") -> DataFrame:
    """Assign each row to one named split by its key's hash and the weights."""
    total = float(sum(weights))
    u = uniform(seed, *key)
    edge, expr = 0.0, None
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        expr = (F.when(u < F.lit(edge), F.lit(name)) if expr is None
                else expr.when(u < F.lit(edge), F.lit(name)))
    last = F.lit(names[-1])
    return df.withColumn(col, last if expr is None else expr.otherwise(last))


def stratified_split(df: DataFrame, label: str, key: Sequence[str], test_size: float,
                     seed: int, col: str = "split") -> DataFrame:
    """Train/test assignment with round(test_size × class size) test rows per class."""
    idx = random_index(df, [label], key, seed)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    j = idx.join(F.broadcast(sizes), label)
    is_test = F.col("__idx") < F.round(F.col("__n") * test_size)
    return j.withColumn(col, F.when(is_test, "test").otherwise("train")).drop(
        "__idx", "__n", "__u")


def undersample(df: DataFrame, label: str, key: Sequence[str], seed: int) -> DataFrame:
    """Cut every class to the smallest class's size by random selection."""
    idx = random_index(df, [label], key, seed)
    m = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).agg(F.min("n").alias("m")).scalar()
    return idx.where(F.col("__idx") < m).drop("__idx", "__u")


def draw_with_replacement(source: DataFrame, label: str, key: str, plan: DataFrame,
                          batch: str, seed: int) -> DataFrame:
    """Draw rows with replacement from each class of ``source``.

    ``plan`` has one row per (``batch``, ``label``) with ``draws``, the number of
    rows to draw. Every draw picks a uniform position in its class, and rows are
    fetched by an equi-join on (class, position). Output keeps the source
    columns plus ``batch`` and ``__draw`` (1-based within batch and class).
    Draws are numbered in blocks dealt over all tasks, so a class may need any number.
    """
    idx = random_index(source, [label], [key], seed)
    sizes = source.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    tasks = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    start = F.explode(F.sequence(F.lit(1).cast("long"), F.col("draws").cast("long"),
                                 F.lit(DRAW_BLOCK).cast("long")))
    blocks = (plan.where(F.col("draws") > 0).join(sizes, label, "inner")
              .select(batch, label, "__n", "draws", start.alias("__start")).repartition(tasks))
    end = F.least(F.col("__start") + (DRAW_BLOCK - 1), F.col("draws"))
    draws = blocks.select(batch, label, "__n",
                          F.explode(F.sequence("__start", end)).alias("__draw"))
    pos = F.floor(uniform(seed + 1, batch, label, "__draw") * F.col("__n")).cast("long")
    draws = draws.withColumn("__idx", pos).drop("__n")
    return draws.join(idx.drop("__u"), [label, "__idx"], "inner").drop("__idx")


def oversample(df: DataFrame, label: str, key: str, seed: int) -> DataFrame:
    """Every row once (``copy_no`` 0) plus random repeats of each smaller class,
    numbered 1, 2, ..., until each class has the largest class's count."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    top = sizes.agg(F.max("n").alias("m")).scalar()
    plan = sizes.select(F.lit(1).alias("__batch"), label, (top - F.col("n")).alias("draws")) \
        .where(F.col("draws") > 0)
    extra = draw_with_replacement(df, label, key, plan, "__batch", seed)
    extra = extra.withColumn("copy_no", F.col("__draw").cast("int")).drop("__batch", "__draw")
    base = df.withColumn("copy_no", F.lit(0))
    return base.unionByName(extra)


def assign_batches(df: DataFrame, order: str, size: int) -> DataFrame:
    """Fixed-size batches in ``order``: position i gets batch i // size, slot i % size."""
    rng = df.agg(F.struct(F.min(order).alias("lo"), F.max(order).alias("hi")).alias("r")).scalar()
    span = (rng["hi"] - rng["lo"] + 1).cast("double")
    bucket = F.floor((F.col(order) - rng["lo"]) / span * BUCKETS)
    idx = dense_index(df, [], [order], bucket)
    return idx.withColumn("batch", F.floor(F.col("__idx") / size).cast("int")) \
        .withColumn("slot", (F.col("__idx") % size).cast("int")).drop("__idx")


def interleave_split(df: DataFrame, label: str, order: str, positive, n_train: int,
                     key: Sequence[str] | None = None) -> DataFrame:
    """Alternate the two classes (positives first), each in ``order``; the first
    ``n_train`` positions train, the rest test. ``position`` = 2 × rank + offset."""
    key = list(key or [order])
    rng = df.agg(F.struct(F.min(order).alias("lo"), F.max(order).alias("hi")).alias("r")).scalar()
    span = (rng["hi"] - rng["lo"] + 1).cast("double")
    bucket = F.floor((F.col(order) - rng["lo"]) / span * BUCKETS)
    idx = dense_index(df, [label], [order, *[k for k in key if k != order]], bucket)
    offset = F.when(F.col(label) == F.lit(positive), 0).otherwise(1)
    pos = idx.withColumn("position", (2 * F.col("__idx") + offset).cast("long")).drop("__idx")
    return pos.withColumn("split", F.when(F.col("position") < n_train, "train").otherwise("test"))


def spread_points(points: DataFrame, x: str, y: str, min_distance: float, key: str) -> DataFrame:
    """The rows whose point is more than ``min_distance`` from every kept point with a smaller ``key``.

    This is what taking the points one by one in order of ``key`` (unique) would keep, found in
    parallel rounds: a point with the smallest undecided key for ``min_distance`` around is kept, and it
    rules out the points around it. Points in one grid cell are always too close, so each cell has
    one candidate a round, and points meet only the candidates and kept points of nearby cells.
    """
    side = min_distance / math.sqrt(2) * (1 - 1e-9)
    near = [(i, j) for i in range(-2, 3) for j in range(-2, 3)]
    left = materialize(points.select(F.col(key).alias("id"), F.col(x).alias("x"), F.col(y).alias("y"))
                       .withColumns({"cx": F.floor(F.col("x") / side), "cy": F.floor(F.col("y") / side)}))
    kept = None

    def around(some: DataFrame) -> DataFrame:
        cells = F.explode(F.array(*[F.struct((F.col("cx") + i).alias("cx"), (F.col("cy") + j).alias("cy")) for i, j in near]))
        return (some.select(F.col("id").alias("other"), F.col("x").alias("ox"), F.col("y").alias("oy"), cells.alias("cell"))
                .select("other", "ox", "oy", "cell.cx", "cell.cy"))

    close = F.hypot(F.col("x") - F.col("ox"), F.col("y") - F.col("oy")) <= min_distance
    while left.limit(1).count():
        best = left.groupBy("cx", "cy").agg(F.min(F.struct("id", "x", "y")).alias("p")).select("cx", "cy", "p.*")
        waiting = (left.join(around(best), ["cx", "cy"]).where(close & (F.col("id") < F.col("other")))
                   .select(F.col("other").alias("id")).distinct())
        chosen = materialize(best.join(waiting, "id", "left_anti"))
        kept = chosen.select("id") if kept is None else kept.union(chosen.select("id"))
        ruled_out = left.join(around(chosen), ["cx", "cy"]).where(close).select("id").distinct()
        left = materialize(left.join(ruled_out, "id", "left_anti"))
    return points.limit(0) if kept is None else points.join(kept.withColumnRenamed("id", key), key, "left_semi")


def thin_points(df: DataFrame, x: str, y: str, min_distance: float, key: str) -> DataFrame:
    """Well-spread rows, ``min_distance`` apart on coordinates scaled to [0, 1] (see ``spread_points``)."""
    r = df.agg(F.struct(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"),
                        F.max(y).alias("y1")).alias("r")).scalar()
    scaled = df.withColumns({"__x": unit_scale(F.col(x), r["x0"], r["x1"]), "__y": unit_scale(F.col(y), r["y0"], r["y1"])})
    return spread_points(scaled, "__x", "__y", min_distance, key).select(*df.columns)


def unit_scale(value: Column, low: Column, high: Column) -> Column:
    """``value`` with ``low`` at 0 and ``high`` at 1; 0 throughout if they are equal."""
    return F.when(high > low, (value - low) / (high - low)).otherwise(0.0)
