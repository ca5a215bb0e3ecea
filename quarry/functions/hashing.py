"""Repeatable randomness from a seeded hash of row keys.

A draw depends only on the seed and the key values, never on partitioning or
row order, so a job re-run on a repartitioned input (or after an executor is
lost and a task recomputed) makes the same choices.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def uniform(seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) from a 64-bit hash of the seed and the keys."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)
