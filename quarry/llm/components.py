"""Connected components of a link table, kept in Spark throughout."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

#: Links that a task handles in each pass, and the fewest tasks. A pass is a row of shuffles, and with a task for every
#: shuffle partition the files of a small table of links would take far more room than its rows.
TASK_LINKS, LEAST_TASKS = 200_000, 8


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id over undirected links.

    ``links`` has long columns ``a`` and ``b``. Returns ``id`` and ``component`` for every id that
    occurs in a link. Each pass takes the smallest label among an id's neighbours and then the
    label of that label, so long chains halve; labels are aggregated, never gathered, and each pass
    is checkpointed. The joins are merge joins, so the driver holds no part of the tables.
    """
    both = materialize(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .where("a <> b").distinct())
    tasks = max(LEAST_TASKS, math.ceil(both.count() / TASK_LINKS))
    both = both.coalesce(tasks)
    labels = materialize(both.groupBy(F.col("a").alias("id"))
                         .agg(F.least(F.min("b"), F.first("a")).alias("component")).coalesce(tasks))
    while True:
        near = (both.join(labels.select(F.col("id").alias("b"), "component").hint("merge"), "b").coalesce(tasks)
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        step = (labels.join(near.hint("merge"), "id").coalesce(tasks)
                .select("id", F.col("component").alias("before"),
                        F.least("component", "near").alias("via")))
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("onward"))
        moved = materialize(step.join(jump.hint("merge"), "via", "left")
                            .select("id", "before", F.least("via", "onward").alias("component")).coalesce(tasks))
        labels = moved.select("id", "component")
        if not moved.where("before <> component").limit(1).count():
            return labels
