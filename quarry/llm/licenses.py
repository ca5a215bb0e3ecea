"""Licence notices in text documents, found by an exact set-similarity join.

Texts are cut into overlapping blocks of words, and a block matches a template when it holds at
least ``CONTAINMENT`` of the template's distinct words. Words are ordered by their frequency in the
corpus, rarest first, and the join compares only pairs that may match:

* prefix: of the words that a match needs, the rarest lies among the template's first
  ``size - needed + 1`` words, so only those are join keys, and texts without any of them are not
  even cut into blocks;
* length: a block must hold as many template words as the shortest template needs;
* position: after the first common word, both sides must have enough words left.

What passes is compared exactly. A template that is a phrase must then also stand in the block as
consecutive words, and its places are counted. Everything is a built-in Spark expression, and only
the templates are broadcast.
"""

from __future__ import annotations

import math
import string
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

CONTAINMENT = 0.8
#: A block starts at every ``STEP``-th word and is twice as long, so that ``STEP`` consecutive words
#: always share a block.
STEP = 128
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """A notice to look for, written in lower case with single spaces between words."""

    label: str
    text: str
    phrase: bool = False  # its words must be consecutive


#: Short phrases that name a licence or reserve all rights.
BASE = [
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
]
#: Names of further licences, and the notices that projects put at the top of their files.
NOTICES = [
    Template("apache", "apache license", True),
    Template("bsd", "bsd license", True),
    Template("mit", "mit license", True),
    Template("mpl", "mozilla public license", True),
    Template("public-domain", "released into the public domain", True),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files to deal in the software without restriction"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of "
                       "the license at"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
                    "gnu general public license as published by the free software foundation"),
]


def _words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters; only A-Z are lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _vocabulary(templates: list[Template]) -> list[str]:
    return sorted({w for t in templates for w in t.text.split()})


def template_words(documents: DataFrame, templates: list[Template]) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_words`` and the template words (``known``) of each text, stored."""
    # Lower-casing all letters is quicker than A-Z alone; it moves no word boundary.
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SEPARATORS), "")
    return materialize(
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words.alias("words"))
        .select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
                F.array_intersect(_strings(_vocabulary(templates)), "words").alias("known")))


def rarest_first(texts: DataFrame, words: list[str]) -> list[str]:
    """``words`` by the number of texts that hold them; on ties, long words are taken for rarer."""
    counts = texts.select(F.explode("known").alias("word")).groupBy("word").count().collect()  # some of ``words``
    seen = {r["word"]: r["count"] for r in counts}
    return sorted(words, key=lambda w: (seen.get(w, 0), -len(w), w))


def _template_keys(templates: list[Template], order: list[str], containment: float) -> list[tuple]:
    """One row for each prefix word of each template."""
    rows = []
    for i, t in enumerate(templates):
        words = sorted(set(t.text.split()), key=order.index)
        needed = math.ceil(containment * len(words) - 1e-9)
        rows += [(i, t.label, t.text.split() if t.phrase else None, words, needed, word, at)
                 for at, word in enumerate(words[:len(words) - needed + 1])]
    return rows


KEY_SCHEMA = ("template int, label string, phrase array<string>, template_words array<string>, needed int, "
              "word string, template_at int")


def match_templates(documents: DataFrame, templates: list[Template], order: list[str],
                    containment: float = CONTAINMENT) -> DataFrame:
    """Every block of text that holds a template.

    ``documents`` has ``doc_id`` and ``text``; ``order`` holds all words of the templates, rarest first.
    Returns ``doc_id``, ``text_hash`` (of the whole text, as ids may repeat), ``block`` (from 0; it starts at word ``STEP * block``), ``template`` (its number in the
    list), ``label``, ``containment`` (the share of the template's distinct words) and, for phrases,
    ``places``: the first words of all occurrences that start in the first half of the block, which
    no other block repeats. A phrase whose only places are in the second half gives no row here.
    Rows that repeat both id and text count once.
    """
    if any(len(t.text.split()) > STEP for t in templates):
        raise ValueError(f"a template has more than {STEP} words")
    rows = _template_keys(templates, order, containment)
    keys = documents.sparkSession.createDataFrame(rows, KEY_SCHEMA)
    shortest = min(needed for *_, needed, _, _ in rows)

    prefix_words = sorted({row[5] for row in rows})
    # Within ``exists``, a text is lower-cased once for all words.
    possible = F.exists(F.array(F.lower("text")),
                        lambda text: reduce(or_, (F.contains(text, F.lit(word)) for word in prefix_words)))
    texts = documents.where(possible).select("doc_id", F.xxhash64("text").alias("text_hash"),
                                             _words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STEP))
    blocks = (texts.select("doc_id", "text_hash", "words", F.posexplode(starts).alias("block", "start"))
              .select("doc_id", "text_hash", "block", "start",
                      F.slice("words", F.col("start") + 1, 2 * STEP).alias("block_words"))
              .withColumn("known", F.array_intersect(_strings(order), "block_words"))
              .where(F.size("known") >= shortest))
    entries = blocks.select("*", F.posexplode(F.slice("known", 1, F.size("known") - shortest + 1)).alias("at", "word"))
    left = F.least(F.size("known") - F.col("at"), F.size("template_words") - F.col("template_at"))
    pairs = entries.join(F.broadcast(keys), "word").where(left >= F.col("needed"))
    # A pair is kept at its first common word only, so it is never compared twice.
    shared = F.array_intersect("known", "template_words")
    matches = (pairs.withColumn("shared", shared)
               .where((F.col("shared")[0] == F.col("word")) & (F.size("shared") >= F.col("needed"))))
    offsets = F.filter(F.sequence(F.lit(0), F.lit(STEP - 1)),
                       lambda i: F.slice("block_words", i + 1, F.size("phrase")) == F.col("phrase"))
    places = F.when(F.col("phrase").isNotNull(), F.transform(offsets, lambda i: i + F.col("start")))
    return (matches.select("doc_id", "text_hash", "block", "template", "label",
                           (F.size("shared") / F.size("template_words")).alias("containment"), places.alias("places"))
            .where(F.col("places").isNull() | (F.size("places") > 0)).distinct())


def scan_licenses(documents: DataFrame, base: list[Template] = BASE, more: list[Template] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """The licences that each document names.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. ``base`` holds phrases whose
    places are counted. Returns for each document: ``doc_id``, ``n_words``, ``n_base`` (places of base
    phrases), ``first_word`` and ``last_word`` (their smallest and largest first word, from 0; null
    without any), ``base_labels`` and ``labels`` (sorted arrays; the latter also from ``more``), and
    ``score``, the highest containment of a template (0 without a match).

    A null text counts as empty. Rows that repeat both id and text give one row; other rows with a
    repeated or null id stay apart. An empty table gives an empty result.
    """
    templates = [*base, *more]
    texts = template_words(documents, templates)
    found = match_templates(documents, templates, rarest_first(texts, _vocabulary(templates)), containment)
    key = ["doc_id", "text_hash"]
    is_base = F.col("template") < len(base)
    found = found.select(*key, "label", "containment", is_base.alias("is_base"), F.size("places").alias("n"),
                         F.array_min("places").alias("low"), F.array_max("places").alias("high"))
    base_only = lambda column: F.when(F.col("is_base"), F.col(column))
    return (texts.drop("known").unionByName(found, allowMissingColumns=True).groupBy(*key)
            .agg(F.max("n_words").alias("n_words"),
                 F.coalesce(F.sum(base_only("n")), F.lit(0)).cast("long").alias("n_base"),
                 F.min(base_only("low")).cast("long").alias("first_word"),
                 F.max(base_only("high")).cast("long").alias("last_word"),
                 F.array_sort(F.collect_set(base_only("label"))).alias("base_labels"),
                 F.array_sort(F.collect_set("label")).alias("labels"),
                 F.coalesce(F.max("containment"), F.lit(0.0)).alias("score"))
            .drop("text_hash"))
