"""File sources and small column operators on files the test writes."""

import math
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.clean import recode, replace_sentinel
from quarry.operators.sampling import interleave_split, thin_points
from quarry.sources import files


def test_csv_with_quoted_line_breaks_and_null_tokens(spark, tmp_path):
    p = tmp_path / "t.csv"
    # Made-up table: a header split over two lines inside quotes and an N/A token.
    p.write_text('team,"previous\nappearances",rank\nAlpha,3,N/A\n"Beta, the",0,7\n')
    schema = T.StructType([T.StructField("team", T.StringType()),
                           T.StructField("prev", T.IntegerType()),
                           T.StructField("rank", T.IntegerType())])
    rows = files.read_csv(spark, str(p), schema).orderBy("team").collect()
    assert [tuple(r) for r in rows] == [("Alpha", 3, None), ("Beta, the", 0, 7)]
    named = files.normalize_names(files.read_csv(spark, str(p)), lower=True)
    assert named.columns == ["team", "previous_appearances", "rank"]


def test_parse_lines(spark, tmp_path):
    p = tmp_path / "lines.txt"
    p.write_text("a,b\n1,x\n2,y\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    assert sorted(tuple(r) for r in files.parse_lines(spark, str(p), schema).collect()) == \
        [(1, "x"), (2, "y")]


def test_libsvm_and_corpus(spark, tmp_path):
    lib = tmp_path / "d.libsvm"
    lib.write_text("1 1:0.5 3:2.0\n0 2:1.0\n")
    df = files.read_libsvm(spark, str(lib), 3)
    assert df.count() == 2 and df.first()["features"].size == 3
    for label, text in (("pos", "good film"), ("neg", "bad film"), ("neg", "café awful")):
        d = tmp_path / "corpus" / label
        os.makedirs(d, exist_ok=True)
        (d / f"{abs(hash(text))}.txt").write_text(text, encoding="utf-8")
    corpus = files.read_corpus(spark, str(tmp_path / "corpus"))
    got = sorted((r["label"], r["text"]) for r in corpus.collect())
    assert got == [("neg", "bad film"), ("neg", "café awful"), ("pos", "good film")]


def test_recode_and_sentinel(spark):
    df = spark.createDataFrame([("PAIDOFF", "x"), ("COLLECTION", None), (None, "y")],
                               "s string, alt string")
    out = df.select(recode(F.col("s"), {"PAIDOFF": "0", "COLLECTION": "1"}).alias("r"),
                    replace_sentinel(F.col("s"), "COLLECTION", F.col("alt")).alias("f")).collect()
    assert [r["r"] for r in out] == ["0", "1", None]
    assert [r["f"] for r in out] == ["PAIDOFF", None, "y"]


def test_interleave_and_thinning(spark):
    df = spark.createDataFrame([(i, 1 if i % 3 == 0 else 0) for i in range(30)], "id long, y int")
    out = {r["id"]: r for r in interleave_split(df, "y", "id", 1, 10).collect()}
    assert out[0]["position"] == 0 and out[1]["position"] == 1 and out[3]["position"] == 2
    assert sum(r["split"] == "train" for r in out.values()) == 10
    pts = spark.createDataFrame([(i, float(i % 10), float(i // 10)) for i in range(100)],
                                "id long, x double, y double")
    kept = []
    for i in range(100):
        if all(math.hypot((i % 10 - j % 10) / 9, (i // 10 - j // 10) / 9) > 0.5 for j in kept):
            kept.append(i)
    got = thin_points(pts, "x", "y", 0.5, "id")
    assert got.columns == ["id", "x", "y"] and sorted(r.id for r in got.collect()) == kept
