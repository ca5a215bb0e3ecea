"""File sources: delimited text, text lines, sparse labelled vectors, document
folders and image folders, each read by Spark's own readers with declared
schemas, plus table writers."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_value: str = "N/A", multiline: bool = True, **options) -> DataFrame:
    """Delimited files with a header; quoted fields may hold line breaks.

    A declared schema is used when given; inference runs only when asked for
    with ``inferSchema="true"``. ``null_value`` tokens become NULL.
    """
    reader = spark.read.option("header", True).option("multiLine", multiline) \
        .option("escape", '"').option("nullValue", null_value)
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def parse_lines(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                header: bool = True) -> DataFrame:
    """Text lines split into typed fields (``from_csv``); the header line is skipped."""
    lines = spark.read.text(path)
    if header:
        first = lines.limit(1).collect()
        if first:
            lines = lines.where(F.col("value") != first[0]["value"])
    parsed = F.from_csv(F.col("value"), schema.simpleString(), {"sep": sep, "mode": "PERMISSIVE"})
    return lines.select(parsed.alias("r")).select("r.*")


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Sparse labelled vectors in LIBSVM format (``label``, ``features``)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """One document per file under ``path/<label>/``: (doc_id, path, label, text).

    The text is decoded as UTF-8; the label is the name of the parent folder.
    """
    docs = spark.read.option("wholetext", True).option("recursiveFileLookup", True) \
        .text(path).select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("path"))
    label = F.element_at(F.split(F.col("path"), "/"), -2)
    return docs.select(F.xxhash64("path").alias("doc_id"), "path", label.alias("label"), "text")


def read_image_folder(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Decoded images under ``path/<label>/`` with their label and size.

    Spark's ``image`` source decodes in the JVM (channels in BGR order).
    """
    imgs = spark.read.format("image").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", True).option("dropInvalid", True).load(path)
    label = F.element_at(F.split(F.col("image.origin"), "/"), -2)
    return imgs.select(F.col("image.origin").alias("path"), label.alias("label"),
                       F.col("image.height").alias("height"), F.col("image.width").alias("width"),
                       F.col("image.nChannels").alias("channels"), F.col("image.data").alias("data"))


def files_per_label(images: DataFrame) -> DataFrame:
    return images.groupBy("label").agg(F.count(F.lit(1)).alias("files"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by=(), header: bool = True) -> None:
    """Write a table as Parquet or CSV (CSV with a header row)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", header).csv(path)
    else:
        w.format(fmt).save(path)


_SPACE = re.compile(r"\s+")


def normalize_names(df: DataFrame, lower: bool = False) -> DataFrame:
    """Every run of white space in a column name becomes ``_`` (optionally lower-cased)."""
    names = [_SPACE.sub("_", c) for c in df.columns]
    if lower:
        names = [n.lower() for n in names]
    return df.toDF(*names)
