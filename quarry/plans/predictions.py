"""The churn model's prediction log: parsing, storage, evaluation and drift.

The service wrote one text row per prediction. Parsing types the fields and
sets aside unreadable rows; outcomes observed weeks later label the
predictions, and the labelled log feeds the evaluation and monitoring jobs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import epoch_micros_to_date, iso_week_monday
from quarry.operators import evaluation as ev
from quarry.operators.clean import earliest_per_key, latest_per_key
from quarry.operators.monitor import outlier_flag, robust_envelope, stability_index, wasserstein
from quarry.operators.sampling import draw_with_replacement
from quarry.operators.windows import change_points
from quarry.session import materialize, path_exists, work_dir
from quarry.sources.tables import Tables

log = logging.getLogger(__name__)

PARSED_COLUMNS = ["unique_id", "logged_at", "year", "month", "y_pred", "proba_churn",
                  "country", "age", "subscriber_type", "num_streams", "model_version",
                  "runtime_s"]
_DECIMAL = r"^\s*[0-9]+(\.[0-9]+)?\s*$"
_PROBA = r"^\[\[\s*(\S+)\s+(\S+)\s*\]\]$"
BASELINE = (2024, 1)


def json_int(query: Column, field: str) -> Column:
    return F.get_json_object(query, f"$.{field}").try_cast("double").try_cast("int")


def parse_fields(raw: DataFrame) -> DataFrame:
    """Type every field of the raw log; ``__reason`` says why a row is unreadable."""
    ts_ok = F.col("timestamp").rlike(_DECIMAL)
    micros = F.floor(F.trim(F.col("timestamp")).try_cast("decimal(38,12)") * 1_000_000) \
        .cast("long")
    is_object = F.json_object_keys(F.col("query")).isNotNull()
    reason = (F.when(~F.coalesce(ts_ok, F.lit(False)), F.lit("timestamp is not a number"))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit("query is not a JSON object")))
    day = epoch_micros_to_date(F.col("__micros"))
    runtime = F.split(F.col("runtime"), ":")
    return (raw.withColumn("__micros", F.when(ts_ok, micros))
            .withColumn("__reason", reason)
            .select(
                "unique_id",
                F.timestamp_micros("__micros").alias("logged_at"),
                F.year(day).alias("year"), F.month(day).alias("month"),
                F.regexp_extract("y_pred", r"\[\s*(\d)\s*\]", 1).try_cast("int").alias("y_pred"),
                F.regexp_extract("y_proba", _PROBA, 2).try_cast("double").alias("proba_churn"),
                F.get_json_object("query", "$.country").alias("country"),
                json_int(F.col("query"), "age").alias("age"),
                F.get_json_object("query", "$.subscriber_type").alias("subscriber_type"),
                json_int(F.col("query"), "num_streams").alias("num_streams"),
                "model_version",
                (runtime[0].try_cast("int") * 3600 + runtime[1].try_cast("int") * 60
                 + runtime[2].try_cast("int")).alias("runtime_s"),
                F.col("query").alias("__query"), "__reason", "timestamp"))


def earliest_rows(raw: DataFrame) -> DataFrame:
    """One typed row per unique_id that has a readable row: the earliest one,
    ties to the smallest query text, which is kept as ``__query``."""
    typed = parse_fields(raw).where(F.col("__reason").isNull())
    return earliest_per_key(typed.select(*PARSED_COLUMNS, "__query"), ["unique_id"],
                            [F.col("logged_at"), F.col("__query")])


def parse_log(raw: DataFrame) -> DataFrame:
    """The typed log, one row per unique_id."""
    return earliest_rows(raw).select(*PARSED_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """Unreadable rows as written, with the reason."""
    typed = parse_fields(raw).where(F.col("__reason").isNotNull())
    return typed.select("unique_id", "timestamp", F.col("__query").alias("query"),
                        F.col("__reason").alias("reason"))


def parsed_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_log(Tables(spark, data_dir).prediction_log)


def labelled_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed predictions joined to their latest outcome (ties to the larger label)."""
    t = Tables(spark, data_dir)
    outcome = latest_per_key(t.outcomes.select("unique_id", "observed_at", "y_true"),
                             ["unique_id"], [F.col("observed_at"), F.col("y_true")])
    return parse_log(t.prediction_log).join(outcome.select("unique_id", "y_true"),
                                            "unique_id", "inner")


@dataclass
class ParseReport:
    rows: int
    quarantined: int
    repeated_ids_dropped: int
    quarantine_path: str


def parse_job(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Parse the log, write the quarantine table and report the counts."""
    raw = Tables(spark, data_dir).prediction_log
    out_dir = out_dir or work_dir(spark, "prediction_log_parse")
    quarantine(raw).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    parsed = parse_log(raw)
    parsed.write.mode("errorifexists").parquet(f"{out_dir}/parsed")
    result = spark.read.parquet(f"{out_dir}/parsed")
    q = spark.read.parquet(f"{out_dir}/quarantine").count()
    readable = raw.count() - q
    n = result.count()
    report = ParseReport(n, q, readable - n, f"{out_dir}/quarantine")
    log.info("prediction log: %s rows parsed, %s quarantined, %s repeated ids dropped",
             report.rows, report.quarantined, report.repeated_ids_dropped)
    return result, report


def prediction_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed prediction log, one row per unique_id, unreadable rows set aside."""
    return parse_job(spark, data_dir)[0]


def append_log(spark: SparkSession, parsed: DataFrame, table: str) -> int:
    """Append parsed rows to a log table partitioned by year and month.

    Rows whose unique_id is already in the table are skipped, so appending the
    same rows again adds nothing; earlier partitions are never rewritten.
    Returns the number of rows appended.
    """
    new = parsed
    if path_exists(spark, table):
        seen = spark.read.parquet(table).select("unique_id")
        new = parsed.join(seen, "unique_id", "left_anti")
    new = new.persist()
    n = new.count()
    if n:
        (new.hint("rebalance", "year", "month").write.mode("append")
         .partitionBy("year", "month").parquet(table))
    new.unpersist()
    return n


def partition_summary(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
        F.array_sort(F.collect_set("model_version")).alias("versions"))


def prediction_log_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed log partitioned by year and month; report each partition."""
    table = work_dir(spark, "prediction_log") + "/log"
    parsed = parsed_from(spark, data_dir)
    append_log(spark, parsed, table)
    return partition_summary(spark, table).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "row_count", "first_at",
        "last_at", "versions")


def model_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions at which the serving model version changes, in time order."""
    parsed = parsed_from(spark, data_dir).select("unique_id", "logged_at", "model_version")
    bucket = F.date_trunc("day", F.col("logged_at"))
    return change_points(parsed, "model_version", ["logged_at", "unique_id"], bucket).select(
        "unique_id", "logged_at", "previous_model_version", "model_version"
    ).withColumnRenamed("previous_model_version", "previous_version")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of logged predictions against outcomes, per model version."""
    return ev.confusion_counts(labelled_from(spark, data_dir), "y_true", "y_pred",
                               ["model_version"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with micro, macro and weighted averages."""
    return ev.classification_report(labelled_from(spark, data_dir), "y_true", "y_pred",
                                    ["model_version"])


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, error rate, standard error and per-class Jaccard per model version."""
    return ev.accuracy_summary(labelled_from(spark, data_dir), "y_true", "y_pred",
                               ["model_version"])


def prediction_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss of logged churn probabilities per model version."""
    return ev.log_loss(labelled_from(spark, data_dir), "y_true", "proba_churn",
                       ["model_version"])


def prediction_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of logged churn probabilities per model version."""
    return ev.roc_auc(labelled_from(spark, data_dir), "y_true", "proba_churn",
                      ["model_version"])


def misclassified(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The first ``n`` wrong predictions in time order (a top-n report)."""
    wrong = labelled_from(spark, data_dir).where(F.col("y_pred") != F.col("y_true"))
    first = wrong.orderBy("logged_at", "unique_id").limit(n)
    from pyspark.sql import Window
    w = Window.orderBy("logged_at", "unique_id")
    return first.select(F.row_number().over(w).cast("int").alias("rank"), "unique_id",
                        "logged_at", "y_true", "y_pred", "proba_churn", "model_version")


def _feature_samples(parsed: DataFrame) -> DataFrame:
    """Long (month, feature, value) rows of 2024, pooled values included."""
    p = parsed.where(F.col("year") == 2024)
    vals = F.array(
        F.struct(F.lit("age").alias("feature"), F.col("age").cast("double").alias("v")),
        F.struct(F.lit("num_streams").alias("feature"),
                 F.col("num_streams").cast("double").alias("v")),
        F.struct(F.lit("pooled").alias("feature"), F.col("age").cast("double").alias("v")),
        F.struct(F.lit("pooled").alias("feature"),
                 F.col("num_streams").cast("double").alias("v")))
    return p.select(F.col("month").cast("int").alias("month"), F.explode(vals).alias("x")) \
        .select("month", "x.feature", "x.v")


def feature_drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wasserstein distance of each 2024 month's request features from January."""
    samples = _feature_samples(parsed_from(spark, data_dir))
    base = samples.where(F.col("month") == BASELINE[1]).select("feature", "v")
    return wasserstein(samples, base, "v", ["month", "feature"], ["feature"]).select(
        "month", "feature", "n", "distance")


def request_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's requests have moved from the baseline month, per request feature."""
    year, month = BASELINE
    return stability_index(parsed_from(spark, data_dir).where(F.col("year") == year), "month", month,
                           ["age", "num_streams"], ["country", "subscriber_type"])


def drift_report(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Monthly class mix, weighted F1, pooled feature distance and a score-drop alert."""
    parsed = materialize(parsed_from(spark, data_dir).where(F.col("year") == 2024).select(
        "unique_id", "year", "month", "y_pred", "age", "num_streams"))
    t = Tables(spark, data_dir)
    outcome = latest_per_key(t.outcomes.select("unique_id", "observed_at", "y_true"),
                             ["unique_id"], [F.col("observed_at"), F.col("y_true")])
    labelled = parsed.join(outcome.select("unique_id", "y_true"), "unique_id", "inner")
    mix = parsed.groupBy("month").agg(F.count(F.lit(1)).alias("n"),
                                      F.avg((F.col("y_pred") == 1).cast("double"))
                                      .alias("share_pred_churn"))
    lab = labelled.groupBy("month").agg(F.count(F.lit(1)).alias("labelled"),
                                        F.avg((F.col("y_true") == 1).cast("double"))
                                        .alias("share_true_churn"))
    f1 = ev.weighted_f1(labelled, "y_true", "y_pred", ["month"])
    samples = _feature_samples(parsed).where(F.col("feature") == "pooled")
    base = samples.where(F.col("month") == BASELINE[1]).select("feature", "v")
    dist = wasserstein(samples, base, "v", ["month", "feature"], ["feature"]).select(
        "month", F.col("distance").alias("distance_pooled"))
    base_f1 = f1.where(F.col("month") == BASELINE[1]).select(
        F.col("weighted_f1").alias("b")).scalar()
    out = (mix.join(lab, "month", "left").join(f1, "month", "left").join(dist, "month", "left")
           .na.fill(0, ["labelled"]))
    drop = base_f1 - F.col("weighted_f1")
    return out.select(F.col("month").cast("int"), "n", "labelled", "share_pred_churn",
                      "share_true_churn", "weighted_f1", drop.alias("f1_drop"),
                      "distance_pooled", (drop > threshold).alias("alert"))


def outlier_rate_drift(spark: SparkSession, data_dir: str, contamination: float = 0.01
                       ) -> DataFrame:
    """Share of each month's requests outside a robust envelope fitted on January."""
    cols = ["age", "num_streams"]
    parsed = parsed_from(spark, data_dir).where(F.col("year") == 2024).select(
        "month", *[F.col(c).cast("double").alias(c) for c in cols]).na.drop(subset=cols)
    base = parsed.where(F.col("month") == BASELINE[1])
    mu, inv, cutoff = robust_envelope(base, cols, contamination)
    flagged = parsed.withColumn("out", outlier_flag(cols, mu, inv, cutoff).cast("double"))
    g = flagged.groupBy("month").agg(F.count(F.lit(1)).alias("n"),
                                     F.avg("out").alias("outlier_share"))
    return g.select(F.col("month").cast("int"), "n", "outlier_share",
                    (F.col("outlier_share") > 0.05).alias("alert"),
                    (F.col("outlier_share") > 0.10).alias("alert_strong"))


def metric_impact(spark: SparkSession, data_dir: str, min_weeks: int = 3) -> DataFrame:
    """Weekly accuracy against weekly churn rate within each model version."""
    lab = labelled_from(spark, data_dir)
    week = iso_week_monday(F.to_date(F.col("logged_at")))
    weekly = lab.groupBy("model_version", week.alias("week")).agg(
        F.avg((F.col("y_pred") == F.col("y_true")).cast("double")).alias("acc"),
        F.avg(F.col("y_true").cast("double")).alias("churn"))
    g = weekly.groupBy("model_version").agg(
        F.count(F.lit(1)).cast("int").alias("weeks"),
        F.corr("acc", "churn").alias("corr"), F.regr_slope("churn", "acc").alias("slope"),
        F.regr_intercept("churn", "acc").alias("intercept"),
        F.avg("acc").alias("mean_accuracy"), F.avg("churn").alias("mean_churn_rate"),
        F.var_pop("acc").alias("va"), F.var_pop("churn").alias("vc"))
    const_a, const_c = F.col("va") == 0, F.col("vc") == 0
    return g.where(F.col("weeks") >= min_weeks).select(
        "model_version", "weeks", F.when(const_a | const_c, None).otherwise(F.col("corr"))
        .alias("corr"), F.when(const_a, None).otherwise(F.col("slope")).alias("slope"),
        F.when(const_a, None).otherwise(F.col("intercept")).alias("intercept"),
        "mean_accuracy", "mean_churn_rate")


def drift_resample_batches(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 11,
                           shares=(0.1, 0.3, 0.5, 0.7, 0.9)) -> DataFrame:
    """Evaluation batches drawn with replacement from January's labelled predictions
    at chosen churn shares."""
    jan = labelled_from(spark, data_dir).where(
        (F.col("year") == BASELINE[0]) & (F.col("month") == BASELINE[1])).select(
        "unique_id", "y_true")
    rows = []
    for b, p in enumerate(shares, start=1):
        rows.append((b, 0, int(round((1 - p) * n))))
        rows.append((b, 1, int(round(p * n))))
    plan = spark.createDataFrame(rows, "batch int, y_true int, draws int")
    drawn = draw_with_replacement(jan, "y_true", "unique_id", plan, "batch", seed)
    from pyspark.sql import Window
    w = Window.partitionBy("batch").orderBy("y_true", "__draw")
    return drawn.select("batch", F.row_number().over(w).cast("int").alias("draw"),
                        "unique_id", F.col("y_true").cast("int"))
