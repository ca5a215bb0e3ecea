"""Bounded samples of labelled documents for fitting text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most.
SAMPLE_ROWS = 8_000


def held_out() -> Column:
    """A fifth of the documents, by their id, that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_sample(documents: DataFrame, labels: DataFrame, label: str,
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts and 0/1 labels of up to ``rows`` labelled documents outside the held-out fifth.

    The sample is the labelled ids with the smallest hashes, so it does not depend on partitioning.
    Returns ``doc_id``, ``text`` and ``label``; rows without a label are left out.
    """
    chosen = (labels.where(~held_out() & F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(F.broadcast(chosen), "doc_id"))  # at most ``rows`` ids
