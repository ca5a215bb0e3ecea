"""Licence scans against a search that compares every template with every place."""

import random
import re

import pytest

from quarry.llm import licenses

WORDS = ["license", "public", "general", "cc", "by", "all", "rights", "reserved", "the", "of", "é", "x1", "y2", "free"]
SCHEMA = "doc_id long, text string, block string, label int, known string"


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    glue = [" ", "-", "\n", ". ", " (", "CC BY", " General Public\nLicense "]
    rows = [(i, "".join(rng.choice(WORDS) + rng.choice(glue) for _ in range(rng.choice([0, 1, 5, 130, 700])))) for i in range(60)]
    notice = licenses.NOTICES[5].text
    rows += [(100, None), (101, ""), (102, "?!"), (103, "KCCK by cc by"), (104, "rights reserved all"),
             (105, "w " * 125 + "All Rights Reserved"), (106, "w " * 127 + "cc by"), (107, "w " * 128 + "cc by " * 200),
             (108, "w " * 110 + notice.upper()), (109, " ".join(notice.split()[:12])), (110, "Mit License")]
    return rows


def test_phrases_match_a_plain_search(spark, texts):
    want = {}
    for i, text in texts:
        w = words_of(text)
        places = [(at, t.label) for t in licenses.BASE for at in range(len(w))
                  if w[at:at + len(t.text.split())] == t.text.split()]
        starts = [at for at, _ in places]
        want[i] = (len(w), len(places), min(starts, default=None), max(starts, default=None), sorted({l for _, l in places}))
    frame = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], SCHEMA)
    got = {r.doc_id: r for r in licenses.scan_licenses(frame).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in got.items()} == want
    assert got[108].labels == ["mit"] and got[108].score == 1.0
    assert got[109].labels == [] and got[110].labels == ["mit"] and got[100].score == 0


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_join_finds_every_block_above_the_threshold(spark, containment):
    rng = random.Random(2)
    templates = [licenses.Template(f"t{i}", " ".join(rng.sample(WORDS, rng.randint(1, 9)))) for i in range(12)]
    rows = [(i, " ".join(rng.choices(rng.sample(WORDS, 5) + ["other"], k=rng.choice([1, 6, 300])))) for i in range(50)]
    want = set()
    for i, text in rows:
        w = words_of(text)
        for block in range(-(-len(w) // licenses.STEP)):
            there = set(w[block * licenses.STEP:(block + 2) * licenses.STEP])
            for k, t in enumerate(templates):
                share = len(there & set(t.text.split())) / len(set(t.text.split()))
                if share >= containment:
                    want.add((i, block, k, round(share, 9)))
    for order in (sorted(WORDS), sorted(WORDS, reverse=True)):
        found = licenses.match_templates(spark.createDataFrame(rows, "doc_id long, text string"), templates, order, containment)
        got = [(r.doc_id, r.block, r.template, round(r.containment, 9)) for r in found.collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_repeated_rows_and_ids(spark):
    rows = [(1, "cc by"), (1, "cc by"), (1, "cc by cc by"), (None, "all rights reserved")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_base) for r in got) == [(0, 1), (1, 1), (1, 2)]
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
