"""Splits and rebalancing of the churn table for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sampling
from quarry.plans.churn import snapshot_from

SEED = 42


def churn_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn table with the model label churn = 1 - is_subscriber."""
    return snapshot_from(spark, data_dir).withColumn(
        "churn", (1 - F.col("is_subscriber")).cast("int"))


def train_split(snap: DataFrame, test_size: float = 0.25, seed: int = SEED) -> DataFrame:
    return sampling.stratified_split(snap, "churn", ["customer_id"], test_size, seed)


def churn_train_split(spark: SparkSession, data_dir: str, test_size: float = 0.25,
                      seed: int = SEED) -> DataFrame:
    """Stratified train/test assignment keeping each churn class's share."""
    return train_split(churn_labelled(spark, data_dir), test_size, seed).select(
        "customer_id", "churn", "split")


def churn_undersample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every churn class cut to the smallest class's size at random."""
    snap = churn_labelled(spark, data_dir)
    return sampling.undersample(snap, "churn", ["customer_id"], seed).select(
        "customer_id", "churn", "country_name", "age", "subscriber_type", "num_streams")


def churn_oversample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Training rows plus random repeats of the smaller class up to the larger one."""
    train = train_split(churn_labelled(spark, data_dir)).where(F.col("split") == "train")
    cols = ["customer_id", "churn", "country_name", "age", "subscriber_type", "num_streams"]
    return sampling.oversample(train.select(*cols), "churn", "customer_id", seed).select(
        "customer_id", "copy_no", *cols[1:])
