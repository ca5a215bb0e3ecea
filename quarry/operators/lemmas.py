"""Base forms of words, looked up in a dictionary without moving the texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Dictionaries with more entries are joined instead of being sent to every task.
BROADCAST_FORMS = 2_000_000


def lemmatize(words: DataFrame, lexicon: DataFrame, column: str = "words", key: str = "doc_id",
              limit: int = BROADCAST_FORMS) -> DataFrame:
    """Replace each word of an array column by its lemma, once; other words stay.

    ``words`` has a unique ``key`` and ``column``; ``lexicon`` has ``form`` (unique) and ``lemma``. The words keep
    their order. A NULL array stays NULL.

    A dictionary of up to ``limit`` forms is sent to the tasks, which look up whole batches of words at
    once. A larger one is joined; the same word in many texts is then counted once in each text and
    dealt over several tasks.
    """
    entries = lexicon.select("form", "lemma").limit(limit + 1).toArrow()
    if entries.num_rows > limit:
        return _joined(words, lexicon, column, key)
    shared = words.sparkSession.sparkContext.broadcast(entries)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forms, lemmas = (shared.value[c].combine_chunks() for c in ("form", "lemma"))
        for batch in batches:
            lists = batch[column]
            flat = lists.flatten()
            found = pc.index_in(flat, value_set=forms)
            flat = pc.coalesce(lemmas.take(found), flat)
            sizes = pc.fill_null(pc.list_value_length(lists), 0)
            ends = pa.concat_arrays([pa.array([0], pa.int32()), pc.cumulative_sum(sizes).cast(pa.int32())])
            yield pa.record_batch({key: batch[key], column: pa.ListArray.from_arrays(ends, flat, mask=lists.is_null())})
    schema = words.select(key, column).schema
    return words.select(key, column).mapInArrow(look_up, schema)


def _joined(words: DataFrame, lexicon: DataFrame, column: str, key: str, salts: int = 64) -> DataFrame:
    """The same by a join: a common word is spread over ``salts`` copies of its dictionary entry."""
    salt = F.pmod(F.xxhash64(key), F.lit(salts)).cast("int")
    per_text = (words.select(key, F.posexplode(column).alias("at", "form"))
                .groupBy(key, "form").agg(F.collect_list("at").alias("places")).withColumn("salt", salt))
    copies = lexicon.select("form", "lemma", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    placed = per_text.join(copies, ["form", "salt"], "left").select(
        key, F.explode("places").alias("at"), F.coalesce("lemma", "form").alias("word"))
    lists = placed.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("placed"))
    empty = F.when(F.col(column).isNotNull(), F.array().cast("array<string>"))
    return (words.select(key, column).join(lists, key, "left")
            .select(key, F.coalesce(F.col("placed.word"), empty).alias(column)))
