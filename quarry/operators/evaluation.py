"""Classifier and regressor metrics, computed as aggregates over prediction rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.windows import bucketed_prefix_sum


def confusion_counts(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Counts per (true, predicted) over the union of labels seen in either
    column of each group, empty cells included."""
    counts = df.groupBy(*by, label, pred).agg(F.count(F.lit(1)).alias("n"))
    labels = df.select(*by, F.col(label).alias("__l")).unionByName(
        df.select(*by, F.col(pred).alias("__l"))).distinct()
    levels = labels.groupBy(*by).agg(F.collect_set("__l").alias("__ls"))
    grid = levels.select(*by, F.explode("__ls").alias(label), "__ls") \
        .select(*by, label, F.explode("__ls").alias(pred))
    cells = grid.join(counts, [*by, label, pred], "left").withColumn(
        "n", F.coalesce("n", F.lit(0)))
    true_tot = counts.groupBy(*by, label).agg(F.sum("n").alias("__t"))
    return cells.join(true_tot, [*by, label], "left").select(
        *by, label, pred, "n", F.try_divide(F.col("n"), F.col("__t")).alias("share_of_true"))


def _div0(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def per_class_counts(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn and support per class (classes: labels seen in either column)."""
    cells = confusion_counts(df, label, pred, by)
    return cells.groupBy(*by, F.col(label).alias("cls")).agg(
        F.sum(F.when(F.col(label) == F.col(pred), F.col("n")).otherwise(0)).alias("tp"),
        F.sum("n").alias("support")).join(
        cells.groupBy(*by, F.col(pred).alias("cls")).agg(F.sum("n").alias("predicted")),
        [*by, "cls"]).select(*by, "cls", "tp", (F.col("predicted") - F.col("tp")).alias("fp"),
                             (F.col("support") - F.col("tp")).alias("fn"), "support")


def classification_report(df: DataFrame, label: str, pred: str,
                          by: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, with micro, macro and
    weighted averages; a zero denominator gives 0."""
    pc = per_class_counts(df, label, pred, by)
    prec = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    per = pc.select(*by, F.col("cls").cast("string").alias("label"), prec.alias("precision"),
                    rec.alias("recall"), "support", "tp", "fp", "fn")
    per = per.withColumn("f1", _div0(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")))
    agg = per.groupBy(*by).agg(
        F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"),
        F.sum("support").alias("support"),
        F.avg("precision").alias("ma_p"), F.avg("recall").alias("ma_r"), F.avg("f1").alias("ma_f"),
        F.sum(F.col("precision") * F.col("support")).alias("w_p"),
        F.sum(F.col("recall") * F.col("support")).alias("w_r"),
        F.sum(F.col("f1") * F.col("support")).alias("w_f"))
    mi_p = _div0(F.col("tp"), F.col("tp") + F.col("fp"))
    mi_r = _div0(F.col("tp"), F.col("tp") + F.col("fn"))
    avgs = agg.select(*by, F.explode(F.array(
        F.struct(F.lit("micro").alias("label"), mi_p.alias("precision"), mi_r.alias("recall"),
                 _div0(2 * mi_p * mi_r, mi_p + mi_r).alias("f1")),
        F.struct(F.lit("macro").alias("label"), F.col("ma_p").alias("precision"),
                 F.col("ma_r").alias("recall"), F.col("ma_f").alias("f1")),
        F.struct(F.lit("weighted").alias("label"), _div0(F.col("w_p"), F.col("support"))
                 .alias("precision"), _div0(F.col("w_r"), F.col("support")).alias("recall"),
                 _div0(F.col("w_f"), F.col("support")).alias("f1")))).alias("x"), "support"
    ).select(*by, "x.label", "x.precision", "x.recall", "x.f1", "support")
    return per.select(*by, "label", "precision", "recall", "f1", "support").unionByName(avgs)


def weighted_f1(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Support-weighted mean of per-class F1 per group."""
    rep = classification_report(df, label, pred, by)
    return rep.where(F.col("label") == "weighted").select(*by, F.col("f1").alias("weighted_f1"))


def accuracy_summary(df: DataFrame, label: str, pred: str, by: Sequence[str] = (),
                     classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Accuracy, error rate, its standard error and per-class Jaccard."""
    hit = (F.col(label) == F.col(pred)).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")]
    for c in classes:
        tp = F.count_if((F.col(label) == c) & (F.col(pred) == c))
        union = F.count_if((F.col(label) == c) | (F.col(pred) == c))
        aggs.append(F.when(union == 0, F.lit(0.0)).otherwise(tp / union).alias(f"jaccard_{c}"))
    out = df.groupBy(*by).agg(*aggs)
    return out.select(*by, "n", "accuracy", (1 - F.col("accuracy")).alias("error_rate"),
                      F.sqrt(F.col("accuracy") * (1 - F.col("accuracy")) / F.col("n"))
                      .alias("std_error"), *[f"jaccard_{c}" for c in classes])


def log_loss(df: DataFrame, label: str, prob: str, by: Sequence[str] = (),
             eps: float = 1e-15) -> DataFrame:
    """Mean negative log of the clipped probability of the true class (binary)."""
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    loss = F.when(F.col(label) == 1, -F.log(p)).otherwise(-F.log(1 - p))
    return df.where(F.col(prob).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(loss).alias("log_loss"))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = (),
            bins: int = 1024) -> DataFrame:
    """Area under the ROC curve, tied scores counting one half.

    Rows are reduced to (group, score) counts of positives and negatives, and
    the negatives below each score come from a bucketed prefix sum, so no
    single task ever holds all scores of a group.
    """
    s = df.where(F.col(score).isNotNull()).groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    lo_hi = s.agg(F.struct(F.min(score).alias("lo"), F.max(score).alias("hi")).alias("r")).scalar()
    width = F.greatest(lo_hi["hi"] - lo_hi["lo"], F.lit(1e-300))
    bucket = F.least(F.floor((F.col(score) - lo_hi["lo"]) / width * bins), F.lit(bins - 1))
    pre = bucketed_prefix_sum(s, list(by), [score], ["neg"], bucket)
    g = pre.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("u"))
    return g.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).select(
        *by, "n_pos", "n_neg", (F.col("u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def regression_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """MSE, RMSE, MAE, R² and residual deviation."""
    r = F.col(label) - F.col(pred)
    g = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(r * r).alias("mse"), F.avg(F.abs(r)).alias("mae"),
        F.var_pop(F.col(label)).alias("__vy"), F.stddev_samp(r).alias("residual_sd"))
    return g.select(*by, "n", "mse", F.sqrt("mse").alias("rmse"), "mae",
                    (1 - F.try_divide(F.col("mse"), F.col("__vy"))).alias("r2"), "residual_sd")


def exact_median(df: DataFrame, value: Column, bins: int = 1024) -> float | None:
    """The exact median of a numeric expression (null without values).

    Approximate quantiles bracket the middle; the values between them are counted
    and ranked in ``bins`` range buckets, so no task holds them all.
    """
    v = df.select(value.cast("double").alias("v")).where("v IS NOT NULL")
    near = v.agg(F.percentile_approx("v", [0.499, 0.501], 10_000).alias("q")).first()["q"]
    if near is None:
        return None
    lo, hi = near
    n, below = v.agg(F.count("v"), F.count_if(F.col("v") < lo)).first()
    counts = v.where(F.col("v").between(lo, hi)).groupBy("v").agg(F.count("v").alias("n"))
    bucket = F.floor((F.col("v") - lo) / max(hi - lo, 1e-300) * bins)
    first = F.col("n_before") + below
    ranked = bucketed_prefix_sum(counts, [], ["v"], ["n"], bucket)
    middle = ranked.where((first <= n // 2) & (first + F.col("n") > (n - 1) // 2))
    return middle.agg((F.min("v") + F.max("v")) / 2).first()[0]
