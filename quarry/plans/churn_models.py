"""Churn classifiers: selection, persistence, scoring, monitoring and comparisons.

The model is a ``PipelineModel`` of the fitted preprocessing (a SQL stage with
the fitted constants), a vector assembler and a classifier, saved under its
version in the model registry folder of the session's checkpoint root.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import uniform
from quarry.operators import evaluation as ev
from quarry.operators import learners
from quarry.operators.sampling import random_index
from quarry.plans.churn_features import NUMERIC, feature_rows, fit_churn_features
from quarry.plans.churn_sampling import SEED, churn_labelled, train_split
from quarry.session import (list_dirs, materialize, path_exists, shared_root, together, work_dir,
                            write_marker)

#: Rows of a few hundred features that one task holds, some 100 MB.
WIDE_ROWS = 50_000
MODEL_COLUMNS = ["country_name", "age", "subscriber_type", "num_streams"]


def binary_scores(pred: DataFrame, label: str = "label", prediction: str = "prediction"
                  ) -> dict[str, float]:
    """Accuracy, weighted F1, churn recall and majority share from one 2×2 count."""
    cells = {(int(r[0]), int(r[1])): r[2] for r in pred.groupBy(
        F.col(label).cast("int"), F.col(prediction).cast("int")).count().collect()}
    n = sum(cells.values())
    labels = sorted({k[0] for k in cells} | {k[1] for k in cells})
    acc = sum(v for (a, b), v in cells.items() if a == b) / n if n else 0.0
    f1w, support = 0.0, {}
    for c in labels:
        tp = cells.get((c, c), 0)
        fp = sum(v for (a, b), v in cells.items() if b == c and a != c)
        fn = sum(v for (a, b), v in cells.items() if a == c and b != c)
        s = tp + fn
        support[c] = s
        p = tp / (tp + fp) if tp + fp else 0.0
        r = tp / (tp + fn) if tp + fn else 0.0
        f1w += (2 * p * r / (p + r) if p + r else 0.0) * s
    tp1 = cells.get((1, 1), 0)
    rec1 = tp1 / support[1] if support.get(1) else 0.0
    return {"accuracy": acc, "weighted_f1": f1w / n if n else 0.0, "recall_churn": rec1,
            "majority_share": max(support.values()) / n if n else 0.0}


def _frame(spark, data_dir) -> DataFrame:
    snap = train_split(materialize(churn_labelled(spark, data_dir)))
    return materialize(snap.withColumn("label", F.col("churn").cast("double")))


def logistic(c: float, n: int, penalty: str = "l2", weight: str | None = None,
             max_iter: int = 100) -> LogisticRegression:
    """Logistic regression with the penalty C of a summed loss: regParam = 1 / (C n)."""
    lr = LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=1.0 if penalty == "l1" else 0.0,
                            standardization=False, maxIter=max_iter)
    return lr.setWeightCol(weight) if weight else lr


def _dealt(rows: DataFrame, n: int) -> DataFrame:
    """``n`` rows that are about to grow many times wider, dealt over tasks by their number."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(tasks, n // WIDE_ROWS), "customer_id")


def _pipeline(fit_rows: DataFrame, clf) -> Pipeline:
    fp = fit_churn_features(fit_rows)
    return Pipeline(stages=[*fp.stages("features"), clf])


def _with_balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    t = sizes.agg(F.struct(F.sum("__n").alias("n"), F.count(F.lit(1)).alias("k")).alias("t")) \
        .scalar()
    return df.join(F.broadcast(sizes), label).withColumn(
        "weight", t["n"] / (t["k"] * F.col("__n"))).drop("__n")


# ---------------------------------------------------------------------------
# Selection, persistence and scoring


def registry(spark: SparkSession, version: str, data_dir: str) -> str:
    """Where models of a version trained on one data folder are kept, across sessions."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/quarry/models/churn/{version}/{source}"


def _saved(spark: SparkSession, version: str, data_dir: str) -> str | None:
    """The committed folder of a version: the first attempt that finished."""
    root = registry(spark, version, data_dir)
    done = [d for d in list_dirs(spark, root) if path_exists(spark, f"{root}/{d}/_COMMITTED")]
    return f"{root}/{done[0]}" if done else None


def load_churn_model(spark: SparkSession, version: str, data_dir: str) -> PipelineModel:
    path = _saved(spark, version, data_dir)
    if path is None:
        raise FileNotFoundError(
            f"churn model version {version!r} is not saved under {registry(spark, version, data_dir)}")
    return PipelineModel.load(f"{path}/model")


def train_churn_model(spark: SparkSession, data_dir: str, version: str = "0.1", folds: int = 5,
                      cs=(0.01, 0.1, 1.0, 10.0)) -> DataFrame:
    """Grid search by mean weighted F1 over folds, holdout report, refit, save.

    A saved model of the version is reused if it was trained on the same data folder.
    """
    saved = _saved(spark, version, data_dir)
    if saved is not None:
        return spark.read.json(f"{saved}/metrics.json")
    path = f"{registry(spark, version, data_dir)}/attempt-{uuid.uuid4().hex[:8]}"
    df = _frame(spark, data_dir)
    train = materialize(df.where(F.col("split") == "train").withColumn(
        "fold", F.floor(uniform(SEED + 1, "customer_id") * folds).cast("int")))
    scores = _cv_scores(train, folds, cs)
    best = max(cs, key=lambda c: (scores[c], -c))
    n_train = train.count()
    holdout = _pipeline(train, logistic(best, n_train)).fit(train)
    test = df.where(F.col("split") == "test")
    pred = holdout.transform(test)
    s = binary_scores(pred)
    auc = ev.roc_auc(pred.withColumn("p1", vector_to_array("probability")[1]), "label", "p1") \
        .first()["auc"]
    holdout.save(f"{path}/holdout")
    final = _pipeline(df, logistic(best, df.count())).fit(df)
    final.save(f"{path}/model")
    rows = [(version, "accuracy", s["accuracy"]), (version, "weighted_f1", s["weighted_f1"]),
            (version, "roc_auc", float(auc)), (version, "majority_share", s["majority_share"])]
    out = spark.createDataFrame(rows, "model_version string, metric string, value double")
    out.coalesce(1).write.mode("errorifexists").json(f"{path}/metrics.json")
    spark.createDataFrame([(json.dumps({"c": best, "cv": scores}),)], "settings string") \
        .coalesce(1).write.mode("errorifexists").text(f"{path}/settings")
    write_marker(spark, f"{path}/_COMMITTED", version)
    return out


def _cv_scores(train: DataFrame, folds: int, cs) -> dict[float, float]:
    """Mean weighted F1 over folds per penalty; the preprocessing is refitted on
    each fold's training rows, and all (penalty, fold) models are fitted together."""
    from quarry.operators import logistic_family as lf
    fps = [fit_churn_features(train.where(F.col("fold") != f)) for f in range(folds)]
    dim = max(len(fp.feature_names) for fp in fps)

    def padded(fp):
        arr = fp.array()
        extra = dim - len(fp.feature_names)
        return F.concat(arr, F.array_repeat(F.lit(0.0), extra)) if extra else arr

    sizes = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}
    total = sum(sizes.values())
    specs, views, weights, masks = [], [], [], []
    for c in cs:
        for f in range(folds):
            specs.append(lf.Spec(1.0 / (c * (total - sizes.get(f, 0)))))
            views.append(f)
            weights.append((F.col("fold") != f).cast("double"))
            masks.append(F.col("fold") == f)
    data = materialize(_dealt(train, total).select(
        F.array(*[padded(fp) for fp in fps]).alias("x"), F.col("churn").alias("y"),
        lf.weight_array(weights).alias("w"), lf.mask_array(masks).alias("m")))
    beta = lf.fit_family(data, specs, dim, views=views)
    conf = lf.confusion_by_model(data, beta, "m", views=views)
    return {c: float(np.mean([lf.scores_from_confusion(conf[i * folds + f])["weighted_f1"]
                              for f in range(folds)])) for i, c in enumerate(cs)}


def churn_model_train(spark: SparkSession, data_dir: str, version: str = "0.1") -> DataFrame:
    """Select, report, refit and save the churn classifier under a version."""
    return train_churn_model(spark, data_dir, version).select("model_version", "metric", "value")


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Churn probability and label for request rows with the model's input columns."""
    p = model.transform(requests)
    y = vector_to_array("probability")[1]
    return p.withColumn("y_proba", y).withColumn("y_pred", (y >= 0.5).cast("int")) \
        .drop("features", "rawPrediction", "probability", "prediction",
              *[c for c in p.columns if c.startswith("__f")])


def batch_score(spark: SparkSession, requests: DataFrame, model: PipelineModel, version: str,
                log_table: str) -> DataFrame:
    """Score request rows, append each once to the prediction log (partitioned by
    year and month of scoring) and return the appended rows."""
    start = time.perf_counter()
    scored = score_requests(model, requests).select(
        F.expr("uuid()").alias("unique_id"), "customer_id",
        F.current_timestamp().alias("scored_at"), "y_pred", "y_proba").checkpoint(eager=True)
    runtime_ms = int((time.perf_counter() - start) * 1000)
    out = scored.select("unique_id", "customer_id", "scored_at", "y_pred", "y_proba",
                        F.lit("(1, 4)").alias("x_shape"), F.lit(version).alias("model_version"),
                        F.lit(runtime_ms).cast("long").alias("runtime_ms"),
                        F.year("scored_at").alias("year"), F.month("scored_at").alias("month"))
    out.write.mode("append").partitionBy("year", "month").parquet(log_table)
    batch_ids = scored.select("unique_id")
    return spark.read.parquet(log_table).join(batch_ids, "unique_id", "left_semi").drop(
        "year", "month")


def churn_batch_score(spark: SparkSession, data_dir: str, version: str = "0.1") -> DataFrame:
    """Score every churn-table customer with a saved model and log each prediction."""
    train_churn_model(spark, data_dir, version)
    requests = churn_labelled(spark, data_dir).select("customer_id", *MODEL_COLUMNS)
    model = load_churn_model(spark, version, data_dir)
    return batch_score(spark, requests, model, version, work_dir(spark, "prediction_log"))


def flip_rate(spark: SparkSession, data_dir: str, version: str = "0.1") -> DataFrame:
    """Change only the country of each customer to every other country and count
    how often the churn prediction flips."""
    train_churn_model(spark, data_dir, version)
    model = load_churn_model(spark, version, data_dir)
    snap = churn_labelled(spark, data_dir).where(F.col("country_name").isNotNull()) \
        .select("customer_id", *MODEL_COLUMNS)
    levels = snap.agg(F.collect_set("country_name").alias("l")).scalar()
    base = score_requests(model, snap).select("customer_id", F.col("y_pred").alias("orig"))
    bound = snap.withColumn("__levels", levels)
    moved = bound.select("customer_id", F.col("country_name").alias("from_country"),
                         F.explode(F.filter("__levels", lambda x: x != F.col("country_name")))
                         .alias("country_name"), "age", "subscriber_type", "num_streams")
    again = score_requests(model, moved).join(base, "customer_id")
    g = again.groupBy("from_country", F.col("country_name").alias("to_country")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("y_pred") != F.col("orig")).alias("flipped"))
    return g.withColumn("flip_rate", F.col("flipped") / F.col("n"))


# ---------------------------------------------------------------------------
# Iterative models, curves and searches on the churn features


def _vectors(spark, data_dir):
    df, fp = feature_rows(spark, data_dir)
    v = materialize(df.select("customer_id", "split", array_to_vector("features").alias("features"),
                              F.col("churn").cast("double").alias("label")))
    return v, fp


def training_log(spark: SparkSession, data_dir: str, iterations: int = 50) -> DataFrame:
    """Per-iteration training log loss and validation accuracy of a boosted model."""
    v, _ = _vectors(spark, data_dir)
    train = v.where(F.col("split") == "train").withColumn(
        "is_val", uniform(SEED + 2, "customer_id") < 0.2)
    fit_rows, val = train.where(~F.col("is_val")), train.where(F.col("is_val"))
    model = GBTClassifier(maxIter=iterations, seed=SEED).fit(fit_rows)
    trees, weights = model.trees, model.treeWeights
    both = train.select("features", "label", "is_val")
    for i, t in enumerate(trees):
        both = t.copy().setPredictionCol(f"__t{i}").transform(both)
    margin, aggs = F.lit(0.0), []
    y = 2 * F.col("label") - 1
    for i, w in enumerate(weights):
        margin = margin + F.lit(float(w)) * F.col(f"__t{i}")
        loss = F.log1p(F.exp(-2 * y * margin))
        aggs += [F.avg(F.when(~F.col("is_val"), loss)).alias(f"l{i}"),
                 F.avg(F.when(F.col("is_val"), ((margin > 0).cast("double") == F.col("label"))
                              .cast("double"))).alias(f"a{i}")]
    r = both.agg(*aggs).first()
    rows = [(i + 1, float(r[f"l{i}"]), float(r[f"a{i}"] or 0.0)) for i in range(len(weights))]
    best = max(rows, key=lambda x: (x[2], -x[0]))[0]
    return spark.createDataFrame([(i, lo, a, i == best) for i, lo, a in rows],
                                 "iteration int, train_loss double, validation_accuracy double, "
                                 "best boolean")


def churn_learning_curve(spark: SparkSession, data_dir: str, splits: int = 5,
                         fractions=(0.1, 0.28, 0.46, 0.64, 0.82, 1.0)) -> DataFrame:
    """Train and test accuracy at six nested training sizes over shuffled splits.

    Every (split, size) model is an unpenalised logistic regression; all 30 are
    fitted together by ``fit_family``. Sizes are exact prefixes of one random
    order of each split's training rows (a distributed index).
    """
    from quarry.operators import logistic_family as lf
    df, fp = feature_rows(spark, data_dir)
    base = materialize(df.select("customer_id", F.col("features").alias("x"), F.col("churn").alias("y")))
    reps = base.select("customer_id", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("s"))
    reps = reps.withColumn("is_test", uniform(SEED + 10, "s", "customer_id") < 0.2)
    train = materialize(random_index(reps.where(~F.col("is_test")), ["s"], ["customer_id"], SEED + 20)
                        .select("customer_id", "s", "__idx"))
    sizes = {r["s"]: r["count"] for r in train.groupBy("s").count().collect()}
    models = [(s, f, int(round(f * sizes[s]))) for s in range(splits) for f in fractions]
    # A customer's place in each split; none where it is a test row.
    places = train.groupBy("customer_id").agg(*[
        F.max(F.when(F.col("s") == s, F.col("__idx"))).alias(f"__p{s}") for s in range(splits)])
    rows = base.join(places, "customer_id", "left")
    member = [F.coalesce(F.col(f"__p{s}") < k, F.lit(False)) for s, _, k in models]
    held = [F.col(f"__p{s}").isNull() for s, _, _ in models]
    data = materialize(_dealt(rows, base.count()).select(
        "x", "y", lf.weight_array(member).alias("w"), lf.mask_array(held).alias("m_test")))
    beta = lf.fit_family(data, [lf.Spec(0.0)] * len(models), len(fp.feature_names))
    c_train = lf.confusion_by_model(data, beta, "w")
    c_test = lf.confusion_by_model(data, beta, "m_test")
    out = []
    for f in fractions:
        idx = [i for i, m in enumerate(models) if m[1] == f]
        tr = [lf.scores_from_confusion(c_train[i])["accuracy"] for i in idx]
        te = [lf.scores_from_confusion(c_test[i])["accuracy"] for i in idx]
        n = int(round(np.mean([models[i][2] for i in idx])))
        out.append((float(f), n, float(np.mean(tr)), float(np.std(tr, ddof=1)),
                    float(np.mean(te)), float(np.std(te, ddof=1))))
    return spark.createDataFrame(out, "fraction double, n_train bigint, train_mean double, "
                                      "train_std double, test_mean double, test_std double")


def draw_settings(n: int, seed: int):
    """Search settings: C log-uniform on [1e-3, 1e3], penalty and class weight from lists."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(1, n + 1):
        c = float(10 ** rng.uniform(-3, 3))
        penalty = ["l1", "l2"][int(rng.integers(2))]
        weight = ["none", "balanced"][int(rng.integers(2))]
        out.append((i, c, penalty, weight))
    return out


def churn_random_search(spark: SparkSession, data_dir: str, n_iter: int = 20, folds: int = 5,
                        seed: int = SEED) -> DataFrame:
    """Randomised search over logistic settings by cross-validated weighted F1.

    All settings × folds are fitted together by ``fit_family``, so the search
    costs a few distributed passes rather than one job per optimiser step.
    """
    from quarry.operators import logistic_family as lf
    df, fp = feature_rows(spark, data_dir)
    train = df.where(F.col("split") == "train").select(
        "customer_id", F.col("features").alias("x"), F.col("churn").alias("y"),
        F.floor(uniform(seed + 3, "customer_id") * folds).cast("int").alias("fold"))
    train = materialize(train)
    sizes = {r["y"]: r["count"] for r in train.groupBy("y").count().collect()}
    total = sum(sizes.values())
    bal = F.lit(0.0)
    for cls, n_cls in sizes.items():
        bal = F.when(F.col("y") == cls, F.lit(total / (len(sizes) * n_cls))).otherwise(bal)
    fold_n = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}
    settings = draw_settings(n_iter, seed)
    specs, weights, masks = [], [], []
    for _, c, penalty, weight in settings:
        for f in range(folds):
            specs.append(lf.Spec(1.0 / (c * (total - fold_n.get(f, 0))), penalty))
            inside = (F.col("fold") != f).cast("double")
            weights.append(inside * (bal if weight == "balanced" else F.lit(1.0)))
            masks.append(F.col("fold") == f)
    data = materialize(_dealt(train, total).select("x", "y", lf.weight_array(weights).alias("w"),
                                                   lf.mask_array(masks).alias("m")))
    beta = lf.fit_family(data, specs, len(fp.feature_names))
    conf = lf.confusion_by_model(data, beta, "m")
    rows = []
    for i, (sid, c, penalty, weight) in enumerate(settings):
        fs = [lf.scores_from_confusion(conf[i * folds + f])["weighted_f1"] for f in range(folds)]
        rows.append((sid, c, penalty, weight, float(np.mean(fs)), float(np.std(fs, ddof=1))))
    best = max(rows, key=lambda r: (r[4], -r[0]))[0]
    return spark.createDataFrame([(*r, r[0] == best) for r in rows],
                                 "id int, c double, penalty string, class_weight string, "
                                 "mean_score double, std_score double, best boolean")


# ---------------------------------------------------------------------------
# Imputation of a missing category by a model


def _impute_frame(snap: DataFrame):
    from quarry.operators.features import fit_preprocessor
    fp = fit_preprocessor(snap, NUMERIC, ["subscriber_type"], impute=["age"])
    return fp


def _country_model(known: DataFrame, c: float):
    from pyspark.ml.feature import StringIndexer
    fp = _impute_frame(known)
    idx = StringIndexer(inputCol="country_name", outputCol="label",
                        stringOrderType="alphabetAsc").fit(known)
    lr = LogisticRegression(family="multinomial", regParam=1.0 / (c * known.count()),
                            standardization=False, maxIter=100)
    model = Pipeline(stages=[*fp.stages("features"), idx, lr]).fit(known)
    return model, idx.labels if hasattr(idx, "labels") else model.stages[-2].labels


def _predicted_country(model, labels, rows: DataFrame) -> DataFrame:
    lab = F.array(*[F.lit(x) for x in labels])
    p = model.transform(rows.withColumn("country_name", F.lit(labels[0])))
    return p.withColumn("__pred", F.element_at(lab, (F.col("prediction") + 1).cast("int")))


def country_impute_by_model(spark: SparkSession, data_dir: str, cs=(0.1, 1.0, 10.0)) -> DataFrame:
    """One completed copy of the churn table's countries per penalty value."""
    snap = materialize(churn_labelled(spark, data_dir))
    known = snap.where(F.col("country_name").isNotNull())
    missing = snap.where(F.col("country_name").isNull())
    parts = []
    for c in cs:
        model, labels = _country_model(known, c)
        filled = _predicted_country(model, labels, missing.drop("country_name")).select(
            F.lit(float(c)).alias("imputation"), "customer_id",
            F.col("__pred").alias("country_name"), F.lit(True).alias("imputed"))
        kept = known.select(F.lit(float(c)).alias("imputation"), "customer_id", "country_name",
                            F.lit(False).alias("imputed"))
        parts.append(kept.unionByName(filled))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def impute_score(spark: SparkSession, data_dir: str, n: int = 50, seed: int = SEED) -> DataFrame:
    """Hide n known countries at random, fill them, and score against the truth."""
    known = churn_labelled(spark, data_dir).where(F.col("country_name").isNotNull())
    idx = materialize(random_index(known, [], ["customer_id"], seed))
    hidden, rest = idx.where(F.col("__idx") < n), idx.where(F.col("__idx") >= n)
    top = rest.groupBy("country_name").count().orderBy(F.col("count").desc(),
                                                        F.col("country_name")).first()[0]
    model, labels = _country_model(rest.drop("__idx", "__u"), 1.0)
    by_model = _predicted_country(model, labels, hidden.withColumnRenamed(
        "country_name", "truth")).select("truth", F.col("__pred").alias("filled"))
    by_freq = hidden.select(F.col("country_name").alias("truth"), F.lit(top).alias("filled"))
    rows = []
    for name, df in (("most_frequent", by_freq), ("model", by_model)):
        rep = ev.classification_report(df, "truth", "filled")
        truths = [r[0] for r in df.select("truth").distinct().collect()]
        per = rep.where(F.col("label").isin(truths)).agg(F.avg("f1")).first()[0]
        correct = df.where(F.col("truth") == F.col("filled")).count()
        rows.append((name, n, correct, correct / n, float(per or 0.0)))
    return spark.createDataFrame(rows, "method string, hidden bigint, correct bigint, "
                                       "accuracy double, macro_f1 double")


# ---------------------------------------------------------------------------
# Ensembles, kernels and networks


def _split_vectors(spark, data_dir):
    v, fp = _vectors(spark, data_dir)
    return v.where(F.col("split") == "train"), v.where(F.col("split") == "test"), fp, v


def _metric_rows(model_name: str, s: dict, keys=("accuracy", "weighted_f1", "majority_share")):
    return [(model_name, k, float(s[k])) for k in keys]


def churn_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single tree, AdaBoost stumps, bagged trees and GBT on the holdout."""
    train, test, fp, v = _split_vectors(spark, data_dir)
    width = len(fp.feature_names)
    rng = np.random.default_rng(SEED)
    halves = [sorted(rng.choice(width, size=max(1, width // 2), replace=False).tolist()) for _ in range(10)]

    def bagged(b: int) -> tuple:
        """A tree fitted on half of the features and of the rows, after the stage that picks the features."""
        sl = VectorSlicer(inputCol="features", outputCol=f"__s{b}", indices=halves[b])
        part = sl.transform(train.where(uniform(SEED + 100 + b, "customer_id") < 0.5))
        return sl, DecisionTreeClassifier(featuresCol=f"__s{b}", predictionCol=f"__v{b}", probabilityCol=f"__pp{b}",
                                          rawPredictionCol=f"__rp{b}", seed=SEED + b).fit(part)

    boost, gbt, tree, *bag = together(spark, [
        partial(learners.adaboost, train, rounds=50, rate=1.0), partial(GBTClassifier(seed=SEED).fit, train),
        partial(DecisionTreeClassifier(maxDepth=5, seed=SEED).fit, train), *[partial(bagged, b) for b in range(10)]])
    votes, scored = F.lit(0.0), test.select("customer_id", "features", "label")
    for b, (sl, m) in enumerate(bag):
        scored = m.transform(sl.transform(scored))
        votes = votes + F.col(f"__v{b}")
    rows = [row for name, pred in (
        ("single_tree", tree.transform(test)), ("adaboost", learners.adaboost_predict(boost, test)),
        ("bagging", scored.withColumn("prediction", (votes > 5).cast("double"))), ("gbt", gbt.transform(test)))
        for row in _metric_rows(name, binary_scores(pred))]
    return spark.createDataFrame(rows, "model string, metric string, value double")


def churn_rbf_svm(spark: SparkSession, data_dir: str, n_features: int = 300, c: float = 1.0
                  ) -> DataFrame:
    """Gaussian-kernel SVM approximated by seeded random Fourier features."""
    train, test, fp, v = _split_vectors(spark, data_dir)
    d = len(fp.feature_names)
    gamma = 1.0 / d
    n = train.count()
    tr = learners.fourier_features(_dealt(train, n), d, n_features, gamma, SEED)
    te = learners.fourier_features(test, d, n_features, gamma, SEED)
    model = LinearSVC(featuresCol="rff", regParam=1.0 / (c * n), maxIter=60).fit(materialize(tr))
    rows = _metric_rows("rbf_svm", binary_scores(model.transform(te)))
    return spark.createDataFrame([(k, val) for _, k, val in rows], "metric string, value double")


def churn_mlp(spark: SparkSession, data_dir: str, hidden=(16, 8), epochs: int = 80) -> DataFrame:
    """ReLU network (16, 8) with a softmax output; best epoch chosen on a validation slice."""
    df, fp = feature_rows(spark, data_dir)
    rows = materialize(df.select("customer_id", "split", F.col("features").alias("x"),
                                 F.col("churn").alias("y")))
    train = rows.where(F.col("split") == "train").withColumn(
        "is_val", uniform(SEED + 4, "customer_id") < 0.2)
    fit_rows, val = train.where(~F.col("is_val")), train.where(F.col("is_val"))
    sizes = [len(fp.feature_names), *hidden, 2]
    net, best_epoch, _ = learners.train_relu_network(fit_rows, val, sizes, epochs, lr=0.01,
                                                     seed=SEED)
    test = rows.where(F.col("split") == "test").select("customer_id", "x", "y")
    scored = learners.network_scores(net, test).withColumn(
        "prediction", (F.col("p1") >= 0.5).cast("double")).withColumn("label", F.col("y"))
    s = binary_scores(scored)
    loss = ev.log_loss(scored, "y", "p1").first()["log_loss"]
    out = [("accuracy", s["accuracy"]), ("weighted_f1", s["weighted_f1"]),
           ("log_loss", float(loss)), ("best_epoch", float(best_epoch)),
           ("majority_share", s["majority_share"])]
    return spark.createDataFrame(out, "metric string, value double")


# ---------------------------------------------------------------------------
# Comparison across models and samplers


def _sampled(train: DataFrame, sampler: str, seed: int = SEED) -> tuple[DataFrame, str | None]:
    """Training rows after a sampler (applied to training rows only)."""
    from quarry.operators.sampling import oversample
    if sampler == "none":
        return train, None
    if sampler == "class_weights":
        return _with_balanced_weights(train), "weight"
    if sampler == "oversample":
        o = oversample(train.select("customer_id", "features", "label"), "label", "customer_id",
                       seed)
        return o.drop("copy_no"), None
    if sampler == "smote":
        from quarry.operators.neighbours import smote
        arr = train.select("customer_id", vector_to_array("features").alias("features"),
                           F.col("label").cast("int").alias("label"))
        s = smote(arr, "customer_id", "label", "features", k=5, seed=seed)
        return s.select(F.col("source_id").alias("customer_id"),
                        array_to_vector("features").alias("features"),
                        F.col("label").cast("double").alias("label")), None
    raise ValueError(sampler)


def _classifier(name: str, weight: str | None, n: int):
    if name in ("logistic", "logistic_kmeans"):
        return logistic(1.0, n, "l2", weight)
    if name == "random_forest":
        rf = RandomForestClassifier(seed=SEED)
        return rf.setWeightCol(weight) if weight else rf
    if name == "linear_svm":
        svm = LinearSVC(regParam=1.0 / n, maxIter=50)
        return svm.setWeightCol(weight) if weight else svm
    raise ValueError(name)


def _with_membership(km, df: DataFrame, k: int) -> DataFrame:
    """Features extended with one-hot k-means membership (width fixed at k)."""
    onehot = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                         lambda i: F.when(i == F.col("__km"), 1.0).otherwise(0.0))
    out = km.transform(df)
    return out.withColumn("features", array_to_vector(F.concat(vector_to_array("features"),
                                                               onehot))).drop("__km")


def churn_compare_models(spark: SparkSession, data_dir: str,
                         samplers=("none", "class_weights", "oversample", "smote")) -> DataFrame:
    """Accuracy, weighted F1, churn recall and majority share on one holdout for
    every (model, sampler) pair."""
    train, test, _, v = _split_vectors(spark, data_dir)

    def prepared(sampler: str) -> tuple:
        tr, weight = _sampled(train, sampler)
        tr = materialize(tr)
        return sampler, tr, weight, tr.count()

    def assess(name: str, sampler: str, tr: DataFrame, weight: str | None, n: int) -> list[tuple]:
        fit_rows, hold = tr, test
        if name == "logistic_kmeans":
            km = KMeans(k=4, seed=SEED, featuresCol="features", predictionCol="__km").fit(tr)
            fit_rows, hold = _with_membership(km, tr, 4), _with_membership(km, test, 4)
        s = binary_scores(_classifier(name, weight, n).fit(fit_rows).transform(hold))
        return [(name, sampler, k, float(s[k])) for k in
                ("accuracy", "weighted_f1", "recall_churn", "majority_share")]

    sampled = together(spark, [partial(prepared, sampler) for sampler in samplers])
    scores = together(spark, [partial(assess, name, *rows) for rows in sampled for name in
                              ("logistic", "random_forest", "linear_svm", "logistic_kmeans")])
    return spark.createDataFrame([row for rows in scores for row in rows], "model string, sampler string, metric string, value double")


# ---------------------------------------------------------------------------
# Neighbour-based classification and synthetic minority rows


def churn_knn(spark: SparkSession, data_dir: str, max_k: int = 10) -> DataFrame:
    """Nearest-neighbour churn votes on the scaled features, accuracy for k = 1..10.

    One exact neighbour join at the largest k serves every smaller k.
    """
    from pyspark.sql import Window
    from quarry.operators.neighbours import knn
    df, _ = feature_rows(spark, data_dir)
    rows = df.select("customer_id", "features", "churn")
    test = rows.where(F.col("customer_id") % 4 == 0)
    train = rows.where(F.col("customer_id") % 4 != 0)
    nb = knn(test, train, max_k, "customer_id", "customer_id", "features")
    lab = nb.join(train.select(F.col("customer_id").alias("neighbour_id"),
                               F.col("churn").alias("nl")), "neighbour_id")
    w = Window.partitionBy("query_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    cum = lab.withColumn("ones", F.sum("nl").over(w))
    pred = cum.select("query_id", F.col("rank").alias("k"),
                      (F.col("ones") * 2 > F.col("rank")).cast("int").alias("pred"))
    truth = test.select(F.col("customer_id").alias("query_id"), "churn")
    scored = pred.join(truth, "query_id")
    n_test = test.count()
    return scored.groupBy("k").agg(F.count_if(F.col("pred") == F.col("churn")).alias("correct")) \
        .select(F.col("k").cast("int"), F.lit(n_test).cast("long").alias("n_test"), "correct",
                (F.col("correct") / F.lit(n_test)).alias("accuracy"))


def churn_smote(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Training rows plus synthetic minority rows between near minority neighbours."""
    from quarry.operators.neighbours import smote
    df, _ = feature_rows(spark, data_dir)
    train = materialize(df.where(F.col("split") == "train").select("customer_id", "features", "churn"))
    return smote(train, "customer_id", "churn", "features", k, SEED).select(
        "source_id", "synthetic", "features", F.col("churn").cast("int"))
