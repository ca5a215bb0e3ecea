"""Text jobs against reference SQL, and HTML tables from made-up pages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import text as tx
from quarry.plans.sql import load


def test_tokens_of_odd_texts(spark):
    rows = [(1, "The Cat's hat, and 2 dogs!"), (2, ""), (3, "... !!! ???"), (4, None),
            (5, "Café naïve A1 b2 x"), (6, "line\nbreak")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["tokens"] for r in df.select(
        "doc_id", tx.clean_tokens(F.col("text")).alias("tokens")).collect()}
    assert got[1] == ["cat", "hat", "dogs"]
    assert got[2] == [] and got[3] == []
    assert got[5] == ["caf", "nave", "a1", "b2"]
    assert got[6] == ["linebreak"]


def test_topic_shares_settle_in_few_steps(monkeypatch):
    from quarry.operators import topics
    rng = np.random.default_rng(0)
    counts, prior = rng.poisson(1.0, (20, 50)).astype(float), np.full(4, 0.25)
    terms = np.exp(topics.expected_log(rng.gamma(100, 0.01, (4, 50))))  # topics that hardly differ
    plain = np.ones((20, 4))
    for _ in range(20000):
        theta = np.exp(topics.expected_log(plain))
        plain = theta * ((counts / (theta @ terms)) @ terms.T) + prior
    calls, real = [], topics.expected_log
    monkeypatch.setattr(topics, "expected_log", lambda w: calls.append(1) or real(w))
    got = topics.infer(counts, np.ones((20, 4)), prior, terms, tolerance=1e-6)
    assert len(calls) < 400 and np.abs(got - plain).max() < 0.01


def test_principal_plane_of_term_counts(spark):
    from quarry.operators.topics import principal_plane
    counts = np.random.default_rng(3).poisson([6.0, 3.0, 1.0, 0.2], (60, 4))
    rows = spark.createDataFrame([([t for t, n in enumerate(row) for _ in range(n)],) for row in counts.tolist()], "features array<int>")
    want = np.linalg.eigh(np.cov(counts.T))[1][:, :-3:-1]
    assert np.allclose(np.abs((principal_plane(rows, 4) * want).sum(axis=0)), 1.0)
