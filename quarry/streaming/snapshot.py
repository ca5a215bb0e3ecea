"""The churn table kept current while play-event files arrive.

State kept between micro-batches, in the shared checkpoint folder:

* ``ids``: the distinct (customer, stream id) pairs seen, one committed folder
  per micro-batch holding only the pairs that batch added, so a repeat of an
  earlier play counts once and each batch writes only its new pairs;
* ``status``: one row per customer with its latest play date and stop flag
  packed in one long (a newer date wins, a stop on the latest date wins) and
  its running count of distinct plays.

Each micro-batch is applied once: a marker records its id, so a restart from
the stream checkpoint skips a batch that was already merged. After each
micro-batch the current churn table is written as a new version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import churn
from quarry.plans.ingestion import read_target, update_target
from quarry.session import list_dirs, materialize, path_exists, write_marker
from quarry.sources.tables import SCHEMAS, Tables


def _committed_ids(spark: SparkSession, state: str) -> DataFrame | None:
    root = f"{state}/ids"
    parts = [f"{root}/{d}" for d in list_dirs(spark, root)
             if path_exists(spark, f"{root}/{d}/_COMMITTED")]
    return spark.read.parquet(*parts) if parts else None


def merge_plays(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> None:
    if path_exists(spark, f"{state}/applied/{batch_id}"):
        return
    ids = batch.where(F.col("stream_id").isNotNull()).select("customer_id", "stream_id").distinct()
    seen = _committed_ids(spark, state)
    if seen is not None:
        ids = ids.join(seen, ["customer_id", "stream_id"], "left_anti")
    folder = f"{state}/ids/b={batch_id:09d}-{uuid.uuid4().hex[:8]}"
    ids.write.mode("errorifexists").parquet(folder)
    new_ids = spark.read.parquet(folder)
    stopped = (F.col("subscription_stopped") == 1).cast("long")
    last = F.unix_date("date").cast("long") * 2 + stopped
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    changes = batch.select("customer_id", last.alias("last"), none.alias("num_streams")).unionByName(
        new_ids.select("customer_id", F.lit(None).cast("long").alias("last"), one.alias("num_streams")))
    old = read_target(spark, f"{state}/status")
    # One aggregate brings old and new together, so the status of all customers is shuffled once.
    status = (changes if old is None else changes.unionByName(old)).groupBy("customer_id").agg(
        F.max("last").alias("last"), F.sum("num_streams").alias("num_streams"))
    update_target(spark, status, f"{state}/status", f"b{batch_id}", overwrite=True)
    write_marker(spark, f"{folder}/_COMMITTED", str(batch_id))
    write_marker(spark, f"{state}/applied/{batch_id}", str(batch_id))


def planned_customers(t: Tables) -> DataFrame:
    """Every customer with a plan, stored, since each new churn table needs them."""
    return materialize(churn.customers(t.subscribers, t.countries)
                       .join(churn.first_plan(t.invoices, t.invoice_items), "customer_id", "inner"))


def snapshot_from_state(customers: DataFrame, status: DataFrame) -> DataFrame:
    plays = status.where(F.col("num_streams") > 0).select(
        "customer_id", F.when(F.col("last") % 2 == 1, 0).otherwise(1).cast("int")
        .alias("is_subscriber"), F.col("num_streams").cast("long"))
    return customers.join(plays, "customer_id", "inner").select(*churn.SNAPSHOT_COLUMNS)


def start(spark: SparkSession, data_dir: str, events_dir: str, state: str, checkpoint: str,
          target: str, files_per_batch: int = 1000):
    """Start the stream: play-event Parquet files in ``events_dir`` → churn table.

    ``files_per_batch`` bounds what one micro-batch reads.
    """
    customers = planned_customers(Tables(spark, data_dir))
    events = (spark.readStream.schema(SCHEMAS["streams"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(events_dir))

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_plays(spark, batch, batch_id, state)
        status = read_target(spark, f"{state}/status")
        if status is not None:
            update_target(spark, snapshot_from_state(customers, status), target, f"b{batch_id}",
                          overwrite=True)

    return (events.writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
