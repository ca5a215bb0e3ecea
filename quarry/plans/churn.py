"""The per-customer churn table and its descriptive analyses.

The churn table is built from the customer database (subscribers, countries,
invoices, invoice items) and the play-event file (streams) as one lazy plan
whose shuffles are all on ``customer_id``. Play events are the largest table
and one customer can hold a large share of them, so every per-customer figure
is computed with partial (map-side) aggregates rather than windows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import (age_in_years, parse_two_digit_date, weekday_monday0,
                                   weekend_flag)
from quarry.functions.strings import full_name
from quarry.operators.clean import earliest_per_key
from quarry.session import work_dir
from quarry.sources.tables import Tables

log = logging.getLogger(__name__)

AS_OF = "2025-01-01"
SNAPSHOT_COLUMNS = ["customer_id", "country_name", "age", "customer_name",
                    "is_subscriber", "subscriber_type", "num_streams"]


def customers(subscribers: DataFrame, countries: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per customer with country name, age and full name.

    Repeated subscriber rows are copies of one customer and count once.
    """
    subs = subscribers.dropDuplicates(["customer_id"])
    names = countries.select("country_id", "country_name")
    return (subs.join(names, "country_id", "left")
            .select("customer_id", "country_name",
                    age_in_years(parse_two_digit_date("dob"), as_of).alias("age"),
                    full_name("first_name", "last_name").alias("customer_name")))


def play_summary(streams: DataFrame) -> DataFrame:
    """Per customer: subscriber status on the latest play date and distinct plays.

    Status is taken over all rows, including those without a stream id: the
    customer has stopped (0) when any row on the latest date is a stop event.
    The max of (date, stopped) is a partial aggregate; the distinct count is
    planned by Spark with a first shuffle on (customer_id, stream_id), which
    spreads a heavy customer over many tasks.
    """
    stopped = (F.col("subscription_stopped") == 1).cast("long")
    # (date, stopped) packed into one long, so the maximum is a hash aggregate.
    last = F.unix_date("date").cast("long") * 2 + stopped
    agg = streams.groupBy("customer_id").agg(
        F.max(last).alias("last"), F.count_distinct("stream_id").alias("num_streams"))
    return agg.select("customer_id",
                      F.when(F.col("last") % 2 == 1, 0).otherwise(1).cast("int")
                      .alias("is_subscriber"),
                      "num_streams")


def first_plan(invoices: DataFrame, invoice_items: DataFrame) -> DataFrame:
    """Per customer: the plan of the earliest invoice, by (date, id), whose item exists."""
    items = invoice_items.select("invoice_item_id", "invoice_item")
    known = invoices.join(items, "invoice_item_id", "inner").select(
        "customer_id", "invoice_date", "invoice_id", "invoice_item")
    first = earliest_per_key(known, ["customer_id"],
                             [F.col("invoice_date"), F.col("invoice_id")])
    return first.select("customer_id", F.col("invoice_item").alias("subscriber_type"))


def snapshot(subscribers: DataFrame, countries: DataFrame, invoices: DataFrame,
             invoice_items: DataFrame, streams: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """The churn table: customers with a known plan and at least one play."""
    plays = play_summary(streams).where(F.col("num_streams") > 0)
    return (customers(subscribers, countries, as_of)
            .join(first_plan(invoices, invoice_items), "customer_id", "inner")
            .join(plays, "customer_id", "inner")
            .select(*SNAPSHOT_COLUMNS))


def snapshot_from(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                  streams: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return snapshot(t.subscribers, t.countries, t.invoices, t.invoice_items,
                    t.streams if streams is None else streams, as_of)


@dataclass
class IngestReport:
    """Counts the ingestion reports while building the churn table."""
    repeated_customer_rows: int = 0
    stream_rows_without_id: int = 0
    customers_written: int = 0
    target: str = ""
    notes: list[str] = field(default_factory=list)


class KeyAlignmentError(RuntimeError):
    """Raised when customer ids are duplicated or lost between ingestion steps."""


def expected_customers(t: Tables) -> DataFrame:
    """Ids that belong in the churn table: known customers with a plan and a play."""
    planned = t.invoices.join(t.invoice_items, "invoice_item_id", "left_semi")
    played = t.streams.where(F.col("stream_id").isNotNull())
    return (t.subscribers.select("customer_id").distinct()
            .join(planned, "customer_id", "left_semi").join(played, "customer_id", "left_semi"))


def check_alignment(expected: DataFrame, written: DataFrame) -> int:
    """The number of rows of ``written``, after checking that it holds every expected
    ``customer_id`` exactly once and no other; raises ``KeyAlignmentError`` if not."""
    found = written.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"))
    both = expected.withColumn("expected", F.lit(True)).join(found, "customer_id", "full")
    c = both.agg(F.count_if(F.col("rows").isNull()).alias("lost"),
                 F.count_if(F.col("expected").isNull()).alias("unknown"),
                 F.count_if(F.col("rows") > 1).alias("repeated"),
                 F.sum("rows").alias("rows")).first()
    if c["lost"] or c["unknown"] or c["repeated"]:
        raise KeyAlignmentError(f"churn table: {c['lost']} customer ids lost, {c['unknown']} "
                                f"unknown, {c['repeated']} repeated")
    return int(c["rows"] or 0)


def build_target(spark: SparkSession, data_dir: str, target: str | None = None,
                 as_of: str = AS_OF) -> tuple[DataFrame, IngestReport]:
    """Build the churn table, check its keys, and write it as the target table.

    Returns the written table (read back) and the ingestion report.
    """
    t = Tables(spark, data_dir)
    report = IngestReport()
    subs = t.subscribers
    counts = subs.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_distinct("customer_id").alias("ids")).first()
    report.repeated_customer_rows = int(counts["rows"] - counts["ids"])
    report.stream_rows_without_id = int(
        t.streams.where(F.col("stream_id").isNull()).count())
    result = snapshot(subs, t.countries, t.invoices, t.invoice_items, t.streams, as_of)
    target = target or work_dir(spark, "subscriber_target")
    result.write.mode("errorifexists").parquet(target)
    written = spark.read.parquet(target)
    report.customers_written = check_alignment(expected_customers(t), written)
    report.target = target
    log.info("churn table: %s repeated customer rows dropped, %s play rows without id, "
             "%s customers written to %s", report.repeated_customer_rows,
             report.stream_rows_without_id, report.customers_written, target)
    return written, report


# ---------------------------------------------------------------------------
# Jobs over the churn table


def subscriber_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and write the churn table; return the written table."""
    written, _ = build_target(spark, data_dir)
    return written


def churn_by_country_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and mean play count per country and plan."""
    snap = snapshot_from(spark, data_dir).where(F.col("country_name").isNotNull())
    return snap.groupBy("country_name", "subscriber_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_subscriber") == 0).alias("churned"),
        F.avg("num_streams").alias("mean_streams"),
    ).select("country_name", "subscriber_type", "customers", "churned",
             (F.col("churned") / F.col("customers")).alias("churn_rate"), "mean_streams")


def _band_counts(binned: DataFrame, band_col: str) -> DataFrame:
    return binned.groupBy(band_col).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_subscriber") == 0).alias("churned"))


def age_band_churn(spark: SparkSession, data_dir: str, bins: int = 3) -> DataFrame:
    """Churn rate per equal-width age band, bands closed on the right."""
    snap = snapshot_from(spark, data_dir).where(F.col("age").isNotNull())
    stats = snap.agg(F.struct(F.min("age").cast("double").alias("lo"),
                              F.max("age").cast("double").alias("hi")).alias("s")).scalar()
    lo, hi = stats["lo"], stats["hi"]

    def edge(i):
        return lo + F.lit(i) * (hi - lo) / F.lit(bins)

    band = F.lit(bins - 1)
    for i in range(bins - 1, 0, -1):
        band = F.when(F.col("age") <= edge(i), F.lit(i - 1)).otherwise(band)
    counts = _band_counts(snap.select(band.cast("int").alias("band"), "is_subscriber"), "band")
    grid = snap.sparkSession.range(bins).select(F.col("id").cast("int").alias("band"))
    return (grid.join(counts, "band", "left")
            .select("band", edge(F.col("band")).alias("lower"),
                    edge(F.col("band") + 1).alias("upper"),
                    F.coalesce("customers", F.lit(0)).alias("customers"),
                    F.coalesce("churned", F.lit(0)).alias("churned"))
            .withColumn("churn_rate", F.try_divide("churned", "customers")))


def streams_quintile_churn(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Churn rate per quantile bin of play count; equal values share a bin."""
    snap = snapshot_from(spark, data_dir)
    probs = [i / bins for i in range(bins + 1)]
    edges = snap.agg(F.array_distinct(F.percentile(F.col("num_streams").cast("double"),
                                                   F.array(*[F.lit(p) for p in probs])))
                     .alias("e")).scalar()
    n_bins = F.greatest(F.size(edges) - 1, F.lit(1))
    v = F.col("num_streams").cast("double")
    below = sum(F.coalesce((F.try_element_at(edges, F.lit(i)) < v).cast("int"), F.lit(0))
                for i in range(2, bins + 2))
    bin_ = F.least(below, n_bins - 1).cast("int")
    counts = _band_counts(snap.select(bin_.alias("bin"), "is_subscriber"), "bin")
    grid = (snap.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
            .where(F.col("bin") < n_bins))
    upper_idx = F.least(F.col("bin") + 1, F.size(edges) - 1)
    return (grid.join(counts, "bin", "left")
            .select("bin", F.element_at(edges, F.col("bin") + 1).alias("lower"),
                    F.element_at(edges, upper_idx + 1).alias("upper"),
                    F.coalesce("customers", F.lit(0)).alias("customers"),
                    F.coalesce("churned", F.lit(0)).alias("churned"))
            .withColumn("churn_rate", F.try_divide("churned", "customers")))


def class_sizes(snap: DataFrame, label: str) -> DataFrame:
    return snap.groupBy(label).agg(F.count(F.lit(1)).alias("size"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest, largest, mean and deviation of plan class sizes, and their ratio."""
    sizes = class_sizes(snapshot_from(spark, data_dir), "subscriber_type")
    return sizes.agg(
        F.count(F.lit(1)).cast("int").alias("classes"),
        F.min("size").alias("min_size"), F.max("size").alias("max_size"),
        F.avg("size").alias("mean_size"), F.stddev_samp("size").alias("std_size"),
    ).withColumn("ratio", F.col("max_size") / F.col("min_size"))


def plan_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan names to indices by falling frequency (ties by name), one to one.

    The window runs over the per-plan counts, one row per plan, not over customers.
    """
    sizes = class_sizes(snapshot_from(spark, data_dir), "subscriber_type")
    w = Window.orderBy(F.col("size").desc(), F.col("subscriber_type").asc())
    return sizes.select("subscriber_type",
                        (F.row_number().over(w) - 1).cast("int").alias("label_index"),
                        F.col("size").alias("n"))


def churn_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by country, plan and status in long form, empty cells included."""
    snap = snapshot_from(spark, data_dir).where(F.col("country_name").isNotNull())
    counts = snap.groupBy("country_name", "subscriber_type", "is_subscriber").agg(
        F.count(F.lit(1)).alias("n"))
    levels = counts.agg(F.collect_set("country_name").alias("c"),
                        F.collect_set("subscriber_type").alias("p"))
    grid = (levels.select(F.explode("c").alias("country_name"), "p")
            .select("country_name", F.explode("p").alias("subscriber_type"))
            .select("country_name", "subscriber_type",
                    F.explode(F.array(F.lit(0), F.lit(1))).alias("is_subscriber")))
    cells = grid.join(counts, ["country_name", "subscriber_type", "is_subscriber"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)))
    totals = counts.groupBy("country_name").agg(F.sum("n").alias("country_total"))
    return (cells.join(totals, "country_name")
            .select("country_name", "subscriber_type",
                    F.col("is_subscriber").cast("int").alias("is_subscriber"), "n",
                    (F.col("n") / F.col("country_total")).alias("share_in_country")))


def churn_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of age and play count by status."""
    snap = snapshot_from(spark, data_dir)
    long = snap.select("is_subscriber", F.explode(F.array(
        F.struct(F.lit("age").alias("variable"), F.col("age").cast("double").alias("v")),
        F.struct(F.lit("num_streams").alias("variable"),
                 F.col("num_streams").cast("double").alias("v")))).alias("x")
    ).select("is_subscriber", "x.variable", "x.v").where(F.col("v").isNotNull())
    q = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return long.groupBy("is_subscriber", "variable").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), q.alias("q"),
        F.max("v").alias("max"),
    ).select("is_subscriber", "variable", "count", "mean",
             F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
             F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
             F.col("q")[2].alias("q75"), "max")


def churn_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights n / (classes * class size) for the churn label."""
    snap = snapshot_from(spark, data_dir).select(
        (1 - F.col("is_subscriber")).cast("int").alias("churn"))
    sizes = snap.groupBy("churn").agg(F.count(F.lit(1)).alias("n_class"))
    tot = sizes.agg(F.struct(F.sum("n_class").alias("n"),
                             F.count(F.lit(1)).alias("k")).alias("t")).scalar()
    return sizes.select("churn", "n_class",
                        (tot["n"] / (tot["k"] * F.col("n_class"))).alias("weight"))


def customer_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key problems between customers, invoices and plays, as one row per check."""
    t = Tables(spark, data_dir)
    subs_ids = t.subscribers.select("customer_id").distinct()
    inv, streams = t.invoices, t.streams
    items = t.invoice_items.select("invoice_item_id")
    stream_ids = streams.select("customer_id").distinct()
    inv_ids = inv.select("customer_id").distinct()
    checks = [
        ("repeated_customer_id",
         t.subscribers.groupBy("customer_id").count().where(F.col("count") > 1)),
        ("stream_customer_unknown", stream_ids.join(subs_ids, "customer_id", "left_anti")),
        ("invoice_customer_unknown", inv_ids.join(subs_ids, "customer_id", "left_anti")),
        ("subscriber_without_invoice", subs_ids.join(inv_ids, "customer_id", "left_anti")),
        ("subscriber_without_stream", subs_ids.join(stream_ids, "customer_id", "left_anti")),
        ("invoice_item_unknown", inv.join(items, "invoice_item_id", "left_anti")),
        ("stream_id_missing", streams.where(F.col("stream_id").isNull())),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("check_name"), "n")
             for name, df in checks]
    repeated = streams.groupBy(*streams.columns).agg(F.count(F.lit(1)).alias("c")).agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("n")).select(
        F.lit("repeated_stream_row").alias("check_name"), "n")
    out = parts[0]
    for p in parts[1:] + [repeated]:
        out = out.unionByName(p)
    return out


def play_weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per weekday (Monday 0) with the project's weekend flag, Friday included."""
    plays = Tables(spark, data_dir).streams.where(F.col("stream_id").isNotNull()).distinct()
    wd = weekday_monday0("date").cast("int")
    counts = plays.groupBy(wd.alias("weekday")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("customer_id").alias("customers"))
    total = counts.agg(F.sum("plays").alias("t")).scalar()
    return counts.select("weekday", weekend_flag(F.col("weekday")).alias("weekend"), "plays",
                         "customers", (F.col("plays") / total).alias("share"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each starting month are active in every later month."""
    active = Tables(spark, data_dir).streams.select(
        "customer_id", F.trunc("date", "month").alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offset = F.months_between("month", "cohort_month").cast("int")
    seen = active.join(cohort, "customer_id").groupBy("cohort_month", offset.alias("month_offset")) \
        .agg(F.count(F.lit(1)).alias("active"))
    last = active.agg(F.max("month")).scalar()
    grid = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers")).withColumn(
        "month_offset", F.explode(F.sequence(
            F.lit(0), F.months_between(last, "cohort_month").cast("int"))))
    n = F.coalesce("active", F.lit(0).cast("long"))
    return grid.join(seen, ["cohort_month", "month_offset"], "left").select(
        "cohort_month", "month_offset", "customers", n.alias("active"),
        (n / F.col("customers")).alias("retention"))
