"""Ordered operations that stay distributed: prefix sums, change points, top-n.

A window with no partition key sends every row to one task. The operators
here split the order into range buckets instead: a per-bucket summary (one row
per bucket) supplies what each bucket needs from the buckets before it, and
the row-level windows run per bucket in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_prefix_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                        values: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``<value>_before``: the sum of each value over the rows of the same
    keys that come strictly earlier in ``order``.

    ``bucket`` must be a non-decreasing function of ``order`` (for example a
    time truncated to the hour, or a score scaled to a bin number).
    """
    b = df.withColumn("__b", bucket)
    totals = b.groupBy(*keys, "__b").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    w_b = (Window.partitionBy(*keys).orderBy("__b")
           .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "__b", *[
        F.coalesce(F.sum(f"__t_{v}").over(w_b), F.lit(0)).alias(f"__o_{v}") for v in values])
    w_in = (Window.partitionBy(*keys, "__b").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1))
    inner = b.select("*", *[F.coalesce(F.sum(v).over(w_in), F.lit(0)).alias(f"__i_{v}")
                            for v in values])
    out = inner.join(offsets, [*keys, "__b"], "left")
    return out.select(*df.columns, *[(F.col(f"__o_{v}") + F.col(f"__i_{v}"))
                                     .alias(f"{v}_before") for v in values])


def change_points(df: DataFrame, value: str, order: Sequence[str], bucket: Column,
                  keys: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` differs from the row just before in ``order``
    (the first row included, with ``previous_<value>`` NULL).

    Rows are compared within range buckets of the order in parallel; the first
    row of a bucket is compared with the last row of the nearest earlier
    non-empty bucket, taken from a one-row-per-bucket summary.
    """
    prev_name = f"previous_{value}"
    b = df.withColumn("__b", bucket)
    w = Window.partitionBy(*keys, "__b").orderBy(*order)
    with_prev = b.withColumn("__prev", F.lag(value).over(w)) \
        .withColumn("__first", F.row_number().over(w) == 1)
    order_struct = F.struct(*[F.col(c) for c in order], F.col(value).alias("__v"))
    last = b.groupBy(*keys, "__b").agg(F.max(order_struct).alias("__last"))
    w_b = Window.partitionBy(*keys).orderBy("__b")
    carry = last.select(*keys, "__b", F.lag(F.col("__last.__v")).over(w_b).alias("__carry"),
                        (F.row_number().over(w_b) == 1).alias("__very_first"))
    j = with_prev.join(carry, [*keys, "__b"], "left")
    prev = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))
    is_change = (F.col("__first") & F.col("__very_first")) | \
        (~(F.col("__first") & F.col("__very_first")) & ~prev.eqNullSafe(F.col(value)))
    return j.where(is_change).select(*df.columns, prev.alias(prev_name))


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (which must be total).

    Spark plans this as a per-group limit ahead of the shuffle
    (``WindowGroupLimit``), so each task keeps at most ``n`` rows per group.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")) \
        .where(F.col(rank_col) <= n)


def wide_ranks(df: DataFrame, by: Sequence[str], rank_col: str, value: str, n: int,
               prefix: str) -> DataFrame:
    """Pivot ranked rows into ``prefix_1`` ... ``prefix_n`` columns (NULL padded)."""
    return df.groupBy(*by).agg(*[
        F.max(F.when(F.col(rank_col) == i, F.col(value))).alias(f"{prefix}_{i}")
        for i in range(1, n + 1)])


def rolling_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    values: Sequence[str], following: int, bucket: Column,
                    chunk: int = 4096) -> DataFrame:
    """Null-skipping ``min_<v>`` and ``max_<v>`` over each row and the next
    ``following`` rows of its group.

    Rows get their position in the group (``dense_index`` style, via range
    buckets), are cut into chunks of ``chunk`` positions, and the first
    ``following`` rows of every chunk are copied into the chunk before it. Each
    chunk's window then sees every frame it needs, so no group, however large,
    lands in a single task.
    """
    one = df.withColumn("__one", F.lit(1))
    pos = bucketed_prefix_sum(one, keys, order, ["__one"], bucket) \
        .withColumnRenamed("__one_before", "__pos").drop("__one")
    pos = pos.withColumn("__chunk", F.floor(F.col("__pos") / chunk))
    own = pos.withColumn("__own", F.lit(True))
    ahead = (pos.where((F.col("__pos") % chunk < following) & (F.col("__chunk") > 0))
             .withColumn("__chunk", F.col("__chunk") - 1).withColumn("__own", F.lit(False)))
    both = own.unionByName(ahead)
    w = (Window.partitionBy(*keys, "__chunk").orderBy("__pos")
         .rowsBetween(Window.currentRow, following))
    out = both.select(*df.columns, "__own", *[
        agg(F.col(v)).over(w).alias(f"{name}_{v}") for v in values
        for name, agg in (("min", F.min), ("max", F.max))])
    return out.where(F.col("__own")).drop("__own")
