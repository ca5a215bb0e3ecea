"""Cleaning: duplicates, newest row per key, empty columns, missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as one aggregate.

    ``max`` of a struct is a partial (map-side) aggregate, so a key holding a
    large share of the rows is reduced in every task before the shuffle, unlike
    a window that would send all of that key's rows to one task.
    ``order`` lists the sort columns, most significant first, each ascending in
    the sense that the greatest wins; negate a column to prefer its smallest.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in others])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the smallest ``order`` tuple per key (see ``latest_per_key``)."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in others])


def _is_missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_report(df: DataFrame, table_name: str) -> DataFrame:
    """Type, missing count and share per column, worst first, from one aggregate.

    NULL is missing, and so is NaN in floating columns; empty strings are values.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(_is_missing(df, c)).alias(f"m{i}")
                      for i, c in enumerate(df.columns)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"m{i}").alias("missing"))
        for i, c in enumerate(df.columns)])).alias("s")
    long = counts.select(F.col("__rows").alias("row_count"), stack).select("row_count", "s.*")
    # One row per column: the ranking window runs over the report, not the table.
    w = Window.orderBy(F.col("missing").desc(), F.col("column_name").asc())
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", "row_count",
        "missing", F.try_divide(F.col("missing"), F.col("row_count")).alias("missing_share"),
        F.row_number().over(w).cast("int").alias("rank"))


def empty_columns(df: DataFrame) -> DataFrame:
    """Columns in which every row is missing (NaN counts for floating columns)."""
    counts = df.agg(*[F.count_if(~_is_missing(df, c)).alias(f"v{i}")
                      for i, c in enumerate(df.columns)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"v{i}").alias("present"))
        for i, c in enumerate(df.columns)])).alias("s")
    return (counts.select(stack).select("s.*").where(F.col("present") == 0)
            .select("column_name", "data_type"))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """``df`` without its all-missing columns (one aggregate, then a projection)."""
    empty = {r["column_name"] for r in empty_columns(df).collect()}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in empty])


def recode(col: Column, mapping: dict, fallback: Column | None = None) -> Column:
    """Map values through ``mapping``; other values keep ``fallback`` (default: the value)."""
    out = None
    for old, new in mapping.items():
        cond = col.isNull() if old is None else col == F.lit(old)
        out = F.when(cond, F.lit(new)) if out is None else out.when(cond, F.lit(new))
    rest = col if fallback is None else fallback
    return rest if out is None else out.otherwise(rest)


def replace_sentinel(col: Column, sentinel, replacement: Column) -> Column:
    """Replace a sentinel value (such as "Not assigned") by another column's value."""
    return F.coalesce(F.nullif(col, F.lit(sentinel)), replacement)


def fill_missing(df: DataFrame, medians: Sequence[str] = (), constants: dict[str, object] | None = None
                 ) -> DataFrame:
    """Replace NULLs by the column's median or by a constant; ``filled`` counts them per row.

    The median comes from counts per distinct value, so columns should hold few of those (ratings,
    counts, categories); it is the mean of the two middle values of an even count. A column without
    any value stays NULL.
    """
    constants = constants or {}
    middle = {}
    if medians:
        row = df.agg(*[F.median(c).alias(c) for c in medians]).first()
        middle = {c: row[c] for c in medians if row[c] is not None}
    values = {**middle, **constants}
    filled = sum((F.col(c).isNull().cast("int") for c in values), F.lit(0))
    return df.withColumn("filled", filled).withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()})
