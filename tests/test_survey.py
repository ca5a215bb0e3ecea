"""The survey's percentages."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from quarry.plans import survey
from quarry.plans.sql import load
from tests.conftest import assert_same, duck


def test_table_matches_sql(spark, sf001):
    assert_same(survey.survey_interest_table(spark, sf001), duck(sf001), load("survey_interest_table"))


def test_percentages_round_exact_halves_up(spark):
    pairs = [(a, b) for b in (1, 3, 7, 16, 32, 160, 800, 4000, 99991) for a in {0, 1, b // 3, b // 2, b - 1, b} if a <= b]
    got = spark.createDataFrame(pairs, "a long, b long").select("a", "b", survey.percentage(F.col("a"), F.col("b")).alias("p"))
    for r in got.collect():
        assert r.p == float((Decimal(100 * r.a) / r.b).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_latest_valid_answer_counts_once(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [(1, "films", " VERY interested\n", at(1)), (1, "films", "Not interested", at(3)), (1, "films", "no opinion", at(4)),
            (1, "films", "Not interested", at(3)), (2, "films", "very interested", at(1)), (3, "news", None, at(1))]
    schema = "respondent_id long, topic string, answer string, answered_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/survey_answers.parquet")
    got = [tuple(r) for r in survey.survey_interest_table(spark, str(tmp_path)).orderBy("rank").collect()]
    assert got == [(1, "films", 33.33, 0.0, 33.33, 2), (2, "news", 0.0, 0.0, 0.0, 0)]
