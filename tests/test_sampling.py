"""Sampling and rebalancing: exact counts, determinism and partition independence."""

from pyspark.sql import functions as F

from quarry.operators import sampling
from quarry.plans import churn_sampling as S


def _counts(df, col="churn"):
    return {r[0]: r[1] for r in df.groupBy(col).count().collect()}


def test_stratified_split_keeps_shares(spark, sf001):
    split = S.churn_train_split(spark, sf001)
    per = {(r["churn"], r["split"]): r["count"] for r in split.groupBy("churn", "split").count()
           .collect()}
    for c in (0, 1):
        n = per[(c, "train")] + per[(c, "test")]
        assert abs(per[(c, "test")] - round(0.25 * n)) <= 1
    assert split.count() == split.select("customer_id").distinct().count()


def test_split_ignores_partitioning(spark, sf001):
    snap = S.churn_labelled(spark, sf001)
    a = sampling.stratified_split(snap, "churn", ["customer_id"], 0.25, 9).select(
        "customer_id", "split").collect()
    b = sampling.stratified_split(snap.repartition(11), "churn", ["customer_id"], 0.25, 9) \
        .select("customer_id", "split").collect()
    assert sorted(a) == sorted(b)


def test_undersample_cuts_to_smallest_class(spark, sf001):
    out = S.churn_undersample(spark, sf001)
    c = _counts(out)
    assert len(set(c.values())) == 1
    full = _counts(S.churn_labelled(spark, sf001))
    assert list(c.values())[0] == min(full.values())
    assert out.count() == out.select("customer_id").distinct().count()


def test_oversample_balances_training_rows(spark, sf001):
    out = S.churn_oversample(spark, sf001)
    c = _counts(out)
    assert len(set(c.values())) == 1
    base = out.where(F.col("copy_no") == 0)
    train = S.churn_train_split(spark, sf001).where(F.col("split") == "train")
    assert base.count() == train.count()
    assert out.join(train.select("customer_id"), "customer_id", "left_anti").count() == 0
    assert out.count() == out.select("customer_id", "copy_no").distinct().count()


def test_dense_index_is_a_permutation(spark):
    df = spark.range(5000).withColumn("g", F.col("id") % 3)
    idx = sampling.random_index(df, ["g"], ["id"], 4)
    for r in idx.groupBy("g").agg(F.min("__idx"), F.max("__idx"), F.count_distinct("__idx"),
                                  F.count(F.lit(1))).collect():
        assert r[1] == 0 and r[2] == r[4] - 1 and r[3] == r[4]


def test_batches_in_id_order(spark):
    df = spark.createDataFrame([(i * 7,) for i in range(200)], "vec_id long")
    rows = sampling.assign_batches(df, "vec_id", 64).orderBy("vec_id").collect()
    assert [(r["batch"], r["slot"]) for r in rows] == [(i // 64, i % 64) for i in range(200)]


def test_draws_beyond_one_block_are_all_made(spark):
    source = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, g string")
    many = 2 * sampling.DRAW_BLOCK + 5
    plan = spark.createDataFrame([(1, "a", many), (1, "b", 0), (2, "b", 1)],
                                 "batch int, g string, draws int")
    out = sampling.draw_with_replacement(source, "g", "id", plan, "batch", 3)
    got = {(r["batch"], r["g"]): (r["n"], r["lo"], r["hi"], r["d"]) for r in out.groupBy("batch", "g").agg(
        F.count("*").alias("n"), F.min("__draw").alias("lo"), F.max("__draw").alias("hi"),
        F.count_distinct("__draw").alias("d")).collect()}
    assert got == {(1, "a"): (many, 1, many, many), (2, "b"): (1, 1, 1, 1)}
