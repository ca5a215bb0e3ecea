"""Table profiles: missing values per column, worst first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.clean import missing_report as report
from quarry.sources.tables import Tables

PROFILED = ("subscribers", "listings", "weather_hourly", "prediction_log")


def missing_report(spark: SparkSession, data_dir: str, tables=PROFILED) -> DataFrame:
    """Type, missing count and share of every column of each table, ranked per table."""
    t = Tables(spark, data_dir)
    out = None
    for name in tables:
        part = report(t[name], name)
        out = part if out is None else out.unionByName(part)
    return out
