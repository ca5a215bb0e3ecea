"""Hypothesis tests on the churn table: play counts, ages and churn rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import stats
from quarry.plans.churn import snapshot_from


def streams_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student and Welch tests of play count, churned (a) against active (b)."""
    snap = snapshot_from(spark, data_dir)
    both = snap.select("subscriber_type", "is_subscriber", "num_streams").unionByName(
        snap.select(F.lit("all").alias("subscriber_type"), "is_subscriber", "num_streams"))
    m = stats.moments(both, "num_streams", ["subscriber_type", "is_subscriber"])
    a = m.where(F.col("is_subscriber") == 0).drop("is_subscriber")
    b = m.where(F.col("is_subscriber") == 1).drop("is_subscriber")
    return stats.two_sample_t(a, b, ["subscriber_type"])


def streams_anova_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of play count and age across plans."""
    return stats.anova(snapshot_from(spark, data_dir), ["num_streams", "age"],
                       "subscriber_type")


def pairwise_country_tests(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Welch tests of play count for every pair of countries, with adjustments."""
    snap = snapshot_from(spark, data_dir).where(F.col("country_name").isNotNull())
    m = stats.moments(snap, "num_streams", ["country_name"]).where(F.col("n") >= 2)
    pairs = stats.welch_pairs(m, "country_name").withColumnsRenamed(
        {"country_name_a": "country_a", "country_name_b": "country_b"})
    return stats.adjust_pvalues(pairs, "p_value", alpha).select(
        "country_a", "country_b", "t", "p_value", "p_bonferroni", "p_bh",
        "reject_bonferroni", "reject_bh")


def _churn_counts(snap: DataFrame, key: str) -> DataFrame:
    return snap.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                 F.count_if(F.col("is_subscriber") == 0).alias("k"))


def churn_binomial_test(spark: SparkSession, data_dir: str, p0: float = 0.25) -> DataFrame:
    """Each country's churn count against a baseline rate."""
    snap = snapshot_from(spark, data_dir).where(F.col("country_name").isNotNull())
    return stats.binomial_test(_churn_counts(snap, "country_name"), "n", "k", p0).select(
        "country_name", "n", "k", "rate", "p_exact", "p_lower", "p_normal")


def churn_beta_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta posterior of each plan's churn rate under a uniform prior."""
    counts = _churn_counts(snapshot_from(spark, data_dir), "subscriber_type")
    return stats.beta_posterior(counts, "n", "k").select(
        "subscriber_type", "n", "k", "mode", "mean", "lower", "upper")


def churn_bootstrap_ci(spark: SparkSession, data_dir: str, reps: int = 1000,
                       level: float = 0.95, seed: int = 7) -> DataFrame:
    """Bootstrap percentile interval of each plan's churn rate."""
    counts = _churn_counts(snapshot_from(spark, data_dir), "subscriber_type")
    return stats.bootstrap_proportion(counts, ["subscriber_type"], "n", "k", reps, level, seed)


def age_normal_fit(spark: SparkSession, data_dir: str, threshold: float = 60) -> DataFrame:
    """Normal fit of customer age per plan with fitted and observed share above a threshold."""
    return stats.fit_normal(snapshot_from(spark, data_dir), "age", ["subscriber_type"],
                            threshold)
