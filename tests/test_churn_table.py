"""The churn table and the analyses that are exact SQL, against DuckDB at sf0.01."""

import pytest

from quarry.plans import churn
from quarry.plans.sql import load
from tests.conftest import assert_same, duck

EXACT = ["churn_by_country_plan", "age_band_churn", "class_balance", "plan_label_index",
         "churn_crosstab", "churn_describe", "churn_class_weights", "customer_key_check",
         "play_weekday_counts"]


def test_snapshot_matches_sql(spark, sf001):
    df = churn.snapshot_from(spark, sf001)
    assert df.columns == churn.SNAPSHOT_COLUMNS
    assert_same(df, duck(sf001), load("subscriber_snapshot"))


def test_written_target_is_keyed(spark, sf001):
    written, report = churn.build_target(spark, sf001)
    assert report.repeated_customer_rows > 0
    assert report.stream_rows_without_id > 0
    assert written.count() == written.select("customer_id").distinct().count()


@pytest.mark.parametrize("name", EXACT)
def test_exact_analyses(spark, sf001, name):
    df = getattr(churn, name)(spark, sf001)
    assert_same(df, duck(sf001), load(name))


def test_missing_report_matches_sql(spark, sf001):
    from quarry.plans import profiling
    assert_same(profiling.missing_report(spark, sf001), duck(sf001), load("missing_report"))


def test_lost_unknown_and_repeated_ids_are_reported(spark):
    ids = lambda *x: spark.createDataFrame([(i,) for i in x], "customer_id long")
    assert churn.check_alignment(ids(1, 2, 3), ids(3, 1, 2)) == 3
    assert churn.check_alignment(ids(), ids()) == 0
    for written in (ids(1, 2), ids(1, 2, 3, 4), ids(1, 2, 3, 3)):
        with pytest.raises(churn.KeyAlignmentError):
            churn.check_alignment(ids(1, 2, 3), written)
