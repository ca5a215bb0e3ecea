"""The survey of viewers' interests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.clean import latest_per_key
from quarry.sources.tables import Tables

ANSWERS = ["very interested", "somewhat interested", "not interested"]


def percentage(part: Column, whole: Column) -> Column:
    """``part`` of ``whole`` (integers) in percent with two decimals, halves rounded up; 0 of nothing is 0.

    The rounding is done on integers, so a share such as 12.345 is an exact half.
    """
    scaled, unit = part * 20000 + whole, whole * 2
    return F.when(whole > 0, (scaled - scaled % unit) / unit / 100).otherwise(0.0)


def survey_interest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of all respondents by interest in each topic, the most wanted topic first.

    A respondent's latest valid answer to a topic counts.
    """
    answers = Tables(spark, data_dir).survey_answers
    given = F.lower(F.regexp_replace("answer", r"^\s+|\s+$", ""))
    valid = answers.withColumn("answer", given).where(F.col("answer").isin(ANSWERS))
    latest = latest_per_key(valid, ["respondent_id", "topic"], [F.col("answered_at"), F.col("answer")])
    counts = latest.groupBy("topic").agg(
        F.count(F.lit(1)).alias("answered"), *[F.count_if(F.col("answer") == a).alias(a.replace(" ", "_")) for a in ANSWERS])
    # Topics without a valid answer are listed too.
    topics = answers.select("topic").distinct().join(counts, "topic", "left").na.fill(0)
    people = answers.agg(F.count_distinct("respondent_id")).scalar()
    wanted = Window.orderBy(F.col("very_interested").desc(), "topic")  # one row for each topic
    ranked = topics.withColumns({"rank": F.row_number().over(wanted).cast("int"), "people": people})
    return ranked.select("rank", "topic", *[percentage(F.col(c), F.col("people")).alias(c)
                                            for c in (a.replace(" ", "_") for a in ANSWERS)], "answered")
