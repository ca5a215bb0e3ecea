"""Churn features and the models that explain them.

The churn table is turned into one named feature vector (imputed, standardised
age and play count, then one-hot country and plan). Feature scores, forest
importances, an exported decision tree and cluster-membership features build on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import stats
from quarry.operators.features import FittedPreprocessor, fit_preprocessor
from quarry.plans.churn_sampling import SEED, churn_labelled, train_split
from quarry.session import materialize, together, work_dir

NUMERIC = ["age", "num_streams"]
CATEGORICAL = ["country_name", "subscriber_type"]


def fit_churn_features(rows: DataFrame) -> FittedPreprocessor:
    return fit_preprocessor(rows, NUMERIC, CATEGORICAL, impute=["age"])


def feature_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FittedPreprocessor]:
    """Churn table with ``features`` (array), ``churn`` and the train/test ``split``.

    The churn table is stored first, so the play events are read once and not for every use of the rows.
    """
    snap = materialize(churn_labelled(spark, data_dir))
    fp = fit_churn_features(snap)
    return train_split(snap).withColumn("features", fp.array()), fp


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted preprocessing of the churn table as one named feature vector per customer."""
    df, fp = feature_rows(spark, data_dir)
    names = F.array(*[F.lit(n) for n in fp.feature_names])
    return df.select("customer_id", "features", names.alias("feature_names"), "churn")


def _train_vectors(spark, data_dir):
    df, fp = feature_rows(spark, data_dir)
    df = materialize(df)
    train = df.where(F.col("split") == "train").select(
        "customer_id", array_to_vector("features").alias("features"),
        F.col("churn").cast("double").alias("label"))
    return train, df, fp


def churn_select_k_best(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Univariate F score of every feature against the churn label; the best k kept."""
    df, fp = feature_rows(spark, data_dir)
    names = F.array(*[F.lit(n) for n in fp.feature_names])
    long = df.select("churn", F.arrays_zip(names.alias("feature"), F.col("features")
                                           .alias("v")).alias("z")) \
        .select("churn", F.explode("z").alias("x")).select("churn", "x.feature", "x.v")
    m = stats.moments(long, "v", ["feature", "churn"])
    per = m.groupBy("feature").agg(
        F.count(F.lit(1)).alias("g"), F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("gm"),
        F.collect_list(F.struct("n", "mean", "var")).alias("parts"))
    ssb = F.aggregate("parts", F.lit(0.0), lambda a, x: a + x["n"] * (x["mean"] - F.col("gm"))
                      * (x["mean"] - F.col("gm")))
    ssw = F.aggregate("parts", F.lit(0.0), lambda a, x: a + (x["n"] - 1)
                      * F.coalesce(x["var"], F.lit(0.0)))
    dfb, dfw = F.col("g") - 1, F.col("n") - F.col("g")
    f = F.when((ssw > 0) & (dfb > 0), (ssb / dfb) / (ssw / dfw)) \
        .when((ssb > 0) & (dfb > 0), F.lit(float("inf")))  # classes without any spread differ
    out = per.select("feature", f.alias("f"), dfb.alias("d1"), dfw.alias("d2"))
    out = out.withColumn("p_value", F.when(F.col("f") == float("inf"), F.lit(0.0)).when(
        F.col("f").isNotNull(), stats.D.f_sf(F.col("f"), F.col("d1"), F.col("d2"))))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("f").desc_nulls_last(), F.col("feature"))
    ranked = out.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("feature", "f", "p_value", "rank", (F.col("rank") <= k).alias("selected"))


def churn_feature_importance(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Random-forest impurity importances, scaled so the largest is 100."""
    train, _, fp = _train_vectors(spark, data_dir)
    model = RandomForestClassifier(numTrees=trees, seed=SEED).fit(train)
    imp = [float(x) for x in model.featureImportances.toArray()]
    top = max(imp) if imp and max(imp) > 0 else 1.0
    rows = sorted(((n, v * 100 / top) for n, v in zip(fp.feature_names, imp)),
                  key=lambda x: (-x[1], x[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def tree_rules(model, names: list[str]) -> list[tuple]:
    """The nodes of a fitted tree in pre-order, as rule-table rows."""
    rows: list[list] = []

    def visit(node, parent):
        nid = len(rows)
        stats_ = node.impurityStats()
        row = [nid, parent, None, None, None, None, int(node.prediction()),
               int(round(stats_.count())), float(node.impurity())]
        rows.append(row)
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            row[2] = names[split.featureIndex()]
            row[3] = float(split.threshold())
            row[4] = visit(node.leftChild(), nid)
            row[5] = visit(node.rightChild(), nid)
        return nid

    visit(model._java_obj.rootNode(), None)
    return [tuple(r) for r in rows]


def churn_decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-5 Gini tree on the training rows, exported as a rule table."""
    train, _, fp = _train_vectors(spark, data_dir)
    model = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=5, impurity="gini",
                                   seed=SEED).fit(train)
    return spark.createDataFrame(tree_rules(model, fp.feature_names),
                                 "node int, parent int, feature string, threshold double, "
                                 "left_child int, right_child int, prediction int, "
                                 "n_train bigint, impurity double")


def cluster_features(train: DataFrame, rows: DataFrame, k: int = 4, seed: int = SEED):
    """Fit k-means and a Gaussian mixture on ``train``; extend ``rows``' features
    with one-hot k-means membership and mixture probabilities (width fixed at k)."""
    km = KMeans(k=k, seed=seed, featuresCol="vec", predictionCol="kmeans_cluster").fit(train)
    gm = GaussianMixture(k=k, seed=seed, featuresCol="vec", predictionCol="__gp",
                         probabilityCol="__prob").fit(train)
    out = gm.transform(km.transform(rows))
    onehot = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                         lambda i: F.when(i == F.col("kmeans_cluster"), 1.0).otherwise(0.0))
    feats = F.concat(vector_to_array("vec"), onehot, vector_to_array("__prob"))
    return out.withColumn("features", feats).drop("__gp", "__prob")


def churn_cluster_features(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Churn features extended with k-means membership and mixture probabilities."""
    df, _ = feature_rows(spark, data_dir)
    v = materialize(df.withColumn("vec", array_to_vector("features")))
    out = cluster_features(v.where(F.col("split") == "train"), v, k)
    return out.select("customer_id", "features", F.col("kmeans_cluster").cast("int"))


def customer_segments(spark: SparkSession, data_dir: str, ks: Sequence[int] = range(3, 8)) -> DataFrame:
    """How many customer segments there are, how clearly they separate, and whether they help to predict churn.

    k-means and a Gaussian mixture each split the customers into k segments. A random forest then
    learns churn with and without the segments. All segments and test predictions are written.
    """
    df, _ = feature_rows(spark, data_dir)
    rows = materialize(df.select("customer_id", "churn", "split", array_to_vector("features").alias("vec")))
    is_train = F.col("split") == "train"
    train = rows.where(is_train)
    whiten, folder, out = stats.whitening(train, "vec"), work_dir(spark, "customer_segments"), []

    def assess(method: str, k: int, extended: DataFrame, silhouette: float | None) -> None:
        data = extended.select("customer_id", "split", F.col("churn").cast("double").alias("label"),
                               array_to_vector("extended").alias("features"))
        model = RandomForestClassifier(numTrees=20, seed=SEED).fit(data.where(is_train))
        (model.transform(data.where(~is_train))
         .select("customer_id", F.col("label").cast("int").alias("churn"), F.col("prediction").cast("int").alias("predicted"))
         .write.parquet(f"{folder}/predictions/method={method}/k={k}"))
        hits, said, true = (spark.read.parquet(f"{folder}/predictions/method={method}/k={k}")
                            .agg(F.sum(F.col("churn") * F.col("predicted")), F.sum("predicted"), F.sum("churn")).first())
        out.append((method, k, silhouette, 2.0 * hits / (said + true) if said or true else 0.0))

    plain = vector_to_array("vec")
    assess("none", 0, rows.withColumn("extended", plain), None)

    def segment(method: str, k: int) -> None:
        if method == "kmeans":
            estimator = KMeans(k=k, seed=SEED, featuresCol="vec", predictionCol="cluster")
            shares = F.array(*[(F.col("cluster") == i).cast("double") for i in range(k)])
        else:
            estimator = GaussianMixture(k=k, seed=SEED, featuresCol="vec", predictionCol="cluster", probabilityCol="share")
            shares = vector_to_array("share")
        placed = materialize(estimator.fit(train).transform(rows).withColumn("extended", F.concat(plain, shares)))
        placed.select("customer_id", "cluster").write.parquet(f"{folder}/segments/method={method}/k={k}")
        assess(method, k, placed, stats.mahalanobis_silhouette(placed.where(is_train), whiten, "vec"))

    together(spark, [partial(segment, method, k) for k in ks for method in ("mixture", "kmeans")])
    return spark.createDataFrame(sorted(out, key=lambda row: (row[1], row[0])), "method string, k int, silhouette double, f1 double")
