"""Model fitting helpers over ``pyspark.ml``: feature vectors, estimators and scores.

Training runs in MLlib (distributed tree and gradient algorithms); the helpers
only assemble vectors, pick the estimator and turn predictions into metric
rows via ``operators.evaluation``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import evaluation as ev

SEED = 42


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error") \
        .transform(df)


def classifier(name: str, label: str = "label", features: str = "features",
               weight: str | None = None, seed: int = SEED, **params) -> Estimator:
    """A binary or multiclass classifier by name."""
    common = dict(labelCol=label, featuresCol=features)
    if weight:
        common["weightCol"] = weight
    if name == "logistic":
        return LogisticRegression(**common, **params)
    if name == "random_forest":
        return RandomForestClassifier(**common, seed=seed, **params)
    if name == "gbt":
        return GBTClassifier(**common, seed=seed, **params)
    if name == "linear_svm":
        return LinearSVC(**common, **params)
    raise ValueError(f"unknown classifier {name!r}")


def regressor(name: str, label: str = "label", features: str = "features", seed: int = SEED,
              **params) -> Estimator:
    if name == "gbt":
        return GBTRegressor(labelCol=label, featuresCol=features, seed=seed, **params)
    if name == "random_forest":
        return RandomForestRegressor(labelCol=label, featuresCol=features, seed=seed, **params)
    raise ValueError(f"unknown regressor {name!r}")


def classification_scores(pred: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> dict[str, float]:
    """Accuracy, weighted F1 and majority share on scored rows, in one small job."""
    p = pred.select(F.col(label).cast("int").alias("y"),
                    F.col(prediction).cast("int").alias("p"))
    acc = p.agg(F.avg((F.col("y") == F.col("p")).cast("double")).alias("a"),
                F.count(F.lit(1)).alias("n")).first()
    maj = p.groupBy("y").count().agg(F.max("count").alias("m")).first()["m"]
    f1 = ev.weighted_f1(p, "y", "p").first()["weighted_f1"]
    return {"accuracy": float(acc["a"]), "weighted_f1": float(f1),
            "majority_share": float(maj) / float(acc["n"])}


def metric_table(spark, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Rows whose last field is a metric value, as a DataFrame with a double value."""
    return spark.createDataFrame(
        [(*r[:-1], None if r[-1] is None else float(r[-1])) for r in rows], schema)
