"""Base forms of words against a plain Python version, in both ways of looking them up."""

import re

import duckdb
import pytest

from quarry.operators import text as tx
from quarry.operators.lemmas import lemmatize


def plain(text, lexicon):
    kept = "".join(c for c in text or "" if c in " \t\n\x0b\x0c\r" or (" " <= c <= "~" and c.isalnum())).lower()
    lemmas = [lexicon.get(w, w) for w in re.split("[ \t\n\x0b\x0c\r]+", kept) if len(w) > 1]
    return [w for w in lemmas if w not in tx.STOP_WORDS]


@pytest.mark.parametrize("limit", [10, 1], ids=["sent", "joined"])
def test_order_repeats_and_chains(spark, limit):
    lexicon = spark.createDataFrame([("were", "be"), ("be", "exist"), ("cats", "cat")], "form string, lemma string")
    rows = [(1, ["cats", "were", "cats", "be", "new"]), (2, []), (3, None), (4, ["cats"] * 50)]
    words = spark.createDataFrame(rows, "doc_id long, words array<string>")
    got = {r.doc_id: r.words for r in lemmatize(words, lexicon, limit=limit).collect()}
    assert got == {1: ["cat", "be", "cat", "exist", "new"], 2: [], 3: None, 4: ["cat"] * 50}


def test_plain_words_join_what_stood_around_deleted_characters(spark):
    frame = spark.createDataFrame([("Cafés, don't\tSTOP\na b—c dé",)], "text string")
    assert frame.select(tx.plain_words(frame.text)).first()[0] == ["cafs", "dont", "stop", "bc"]
