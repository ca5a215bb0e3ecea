"""Score prediction requests as they arrive, writing each request once.

A request is an id, a time and the query as JSON text, read as a file stream
with a declared schema. The stream types the query's fields itself: requests
with missing or mistyped fields go to a quarantine sink with the reason, the
rest are scored by the saved churn model (loaded once per version). A request
id is scored once however often and in whichever file it arrives; the ids are
kept in the stream's state, which grows with them. The checkpointed Parquet
sink, partitioned by year and month, lands each score once across restarts.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.churn_models import score_requests
from quarry.plans.predictions import earliest_rows, json_int
from quarry.sources.tables import Tables

REQUEST_SCHEMA = T.StructType([
    T.StructField("unique_id", T.StringType()), T.StructField("logged_at", T.TimestampType()),
    T.StructField("query", T.StringType())])


def write_requests(spark: SparkSession, data_dir: str, out: str, parts: int = 4) -> None:
    """Write the log's requests as several files, for replay as a stream."""
    rows = earliest_rows(Tables(spark, data_dir).prediction_log)
    rows.select("unique_id", "logged_at", F.col("__query").alias("query")).repartition(parts) \
        .write.mode("errorifexists").parquet(out)


def typed_requests(requests: DataFrame) -> DataFrame:
    """Add the query's typed fields and ``reason``, null for a request that can be scored.

    Only ``age`` and ``country`` may be missing, since the model fills them in.
    """
    def raw(field: str) -> Column:
        return F.get_json_object("query", f"$.{field}")

    missing = F.greatest(*[c.isNull() for c in (F.col("unique_id"), F.col("logged_at"),
                                                raw("subscriber_type"), raw("num_streams"))])
    mistyped = F.greatest(*[raw(f).isNotNull() & json_int(F.col("query"), f).isNull()
                            for f in ("age", "num_streams")])
    return requests.select(
        "*", raw("country").alias("country"), json_int(F.col("query"), "age").alias("age"),
        raw("subscriber_type").alias("subscriber_type"),
        json_int(F.col("query"), "num_streams").alias("num_streams"),
        F.when(missing, "missing field").when(mistyped, "mistyped field").alias("reason"))


def to_model_input(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Map request fields to the model's columns; the country is matched to the
    canonical name ignoring case (the first name where several are equal so)."""
    names = countries.groupBy(F.lower("country_name").alias("__c")).agg(
        F.min("country_name").alias("country_name"))
    return requests.withColumn("__c", F.lower("country")).join(names, "__c", "left").drop("__c")


def start(spark: SparkSession, data_dir: str, requests_dir: str, model: PipelineModel,
          version: str, out: str, quarantine: str, checkpoint: str):
    """Start the scoring and the quarantine stream over the files in ``requests_dir``."""
    reqs = typed_requests(spark.readStream.schema(REQUEST_SCHEMA)
                          .option("maxFilesPerTrigger", 1000).parquet(requests_dir))
    countries = Tables(spark, data_dir).countries
    good = reqs.where("reason IS NULL").dropDuplicates(["unique_id"])
    bad = reqs.where("reason IS NOT NULL").select("unique_id", "logged_at", "query", "reason")
    scored = score_requests(model, to_model_input(good, countries)).select(
        "unique_id", F.current_timestamp().alias("scored_at"), "y_pred", "y_proba",
        F.lit(version).alias("model_version"), F.year("logged_at").alias("year"),
        F.month("logged_at").alias("month"))
    q1 = (scored.writeStream.format("parquet").option("path", out)
          .option("checkpointLocation", f"{checkpoint}/scored").partitionBy("year", "month")
          .trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", quarantine)
          .option("checkpointLocation", f"{checkpoint}/quarantine")
          .trigger(availableNow=True).start())
    return q1, q2
