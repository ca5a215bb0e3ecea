"""Scores that combine several measures of a row."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_score(weights: dict[str, float]) -> Column:
    """The sum of columns times their weights; a NULL measure counts as 0."""
    return reduce(add, (F.coalesce(F.col(c), F.lit(0)) * F.lit(w) for c, w in weights.items()))
