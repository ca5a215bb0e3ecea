"""The churn table over time: as it stood on a past date, and its changes month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.churn import snapshot
from quarry.sources.tables import Tables


def churn_snapshot_at(spark: SparkSession, data_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    """The churn table at the end of a past date: later plays and invoices do not count."""
    t, day = Tables(spark, data_dir), F.lit(as_of).cast("date")
    past = snapshot(t.subscribers, t.countries, t.invoices.where(F.col("invoice_date") <= day), t.invoice_items,
                    t.streams.where(F.col("date") <= day), as_of)
    return past.select(day.alias("as_of"), "*")


def status_changes(subscribers: DataFrame, invoices: DataFrame, invoice_items: DataFrame, streams: DataFrame) -> DataFrame:
    """When each customer enters the churn table, stops and comes back.

    Returns ``customer_id``, ``month`` (its first day), ``is_subscriber`` at that month's end and ``before``, the
    status until then, which is NULL where the customer enters. A status holds until the customer's
    next row, so the table of any month can be read off these rows.

    Plays are reduced to one status for each customer and month before anything is ordered.
    """
    month = lambda date: F.trunc(date, "month")
    plays = streams.groupBy("customer_id", month("date").alias("month")).agg(
        # The date and the stop flag packed into one number: its maximum is the status on the latest date.
        F.max(F.unix_date("date").cast("long") * 2 + (F.col("subscription_stopped") == 1).cast("long")).alias("last"),
        F.count("stream_id").alias("named"))
    customer = Window.partitionBy("customer_id")
    played = plays.withColumn("first_play", F.min(F.when(F.col("named") > 0, F.col("month"))).over(customer))
    planned = (invoices.join(invoice_items.select("invoice_item_id"), "invoice_item_id", "left_semi")
               .groupBy("customer_id").agg(month(F.min("invoice_date")).alias("first_invoice")))
    known = planned.join(subscribers.select("customer_id"), "customer_id", "left_semi")
    # A customer is in the table from the month with both a play and an invoice; what came before only sets the status then.
    entry = F.greatest("first_play", "first_invoice")
    status = (played.where(F.col("first_play").isNotNull()).join(known, "customer_id")
              .groupBy("customer_id", F.greatest("month", entry).alias("month"))
              .agg(F.max("last").alias("last"))
              .select("customer_id", "month", (1 - F.col("last") % 2).cast("int").alias("is_subscriber")))
    before = F.lag("is_subscriber").over(customer.orderBy("month"))
    return status.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("is_subscriber")))


def churn_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and churned customers at the end of every month, and who joined, stopped or came back."""
    t = Tables(spark, data_dir)
    changes = status_changes(t.subscribers, t.invoices, t.invoice_items, t.streams)
    enters, stopped = F.col("before").isNull(), F.col("is_subscriber") == 0
    per_month = changes.groupBy("month").agg(
        F.count_if(enters).alias("joined"), F.count_if(~enters & stopped).alias("stopped"),
        F.count_if(~enters & ~stopped).alias("returned"), F.count_if(enters & stopped).alias("joined_churned"))
    span = t.streams.agg(F.trunc(F.min("date"), "month").alias("low"), F.trunc(F.max("date"), "month").alias("high"))
    months = (span.where(F.col("low").isNotNull())
              .select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    table = months.join(per_month, "month", "left").na.fill(0)
    so_far = Window.orderBy("month")  # one row for each month
    return (table.withColumn("customers", F.sum("joined").over(so_far))
            .withColumn("churned", F.sum(F.col("joined_churned") + F.col("stopped") - F.col("returned")).over(so_far))
            .select("month", "customers", "churned", F.try_divide("churned", "customers").alias("churn_rate"),
                    "joined", "stopped", "returned"))
