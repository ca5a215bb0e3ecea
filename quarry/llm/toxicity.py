"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other alphabets, digits and signs that stand for
letters become plain letters, and punctuation becomes space. The lexicon holds words and word stems
with weights. An Aho-Corasick automaton finds all of them in one pass over a text; a hit inside an
exception phrase does not count. The sum of weights, normalised by the text's length, gives the
score through a logistic curve.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import materialize

#: Characters that are read as a letter. l, 1 and | are all read as i, since 1 stands for either.
LOOKALIKES = {
    "a": "@4аαａ", "b": "8вｂ", "c": "сϲｃ", "d": "ԁｄ", "e": "3еεｅ", "g": "9ɡｇ", "h": "һｈ",
    "i": "l1|іιıӏｉｌ", "j": "јｊ", "k": "кκｋ", "m": "мｍ", "n": "ոｎ", "o": "0оοｏ", "p": "рρｐ",
    "r": "гｒ", "s": "5$ѕｓ", "t": "7тτｔ", "u": "υսｕ", "v": "ѵνｖ", "w": "ԝｗ", "x": "хχｘ",
    "y": "уγｙ", "z": "2ｚ",
}
_SPACES = "".join(chr(c) for c in range(128) if not chr(c).isalnum() and chr(c) not in "@$|")
_FOLD = str.maketrans({**{c: letter for letter, alike in LOOKALIKES.items() for c in alike},
                       **dict.fromkeys(_SPACES + "«»“”„‘’–—… ", " "),
                       **dict.fromkeys("­​‌‍⁠﻿", None)})

#: Longest stem that the lexicon learns.
STEM = 14


class Lexicon(NamedTuple):
    """Weights of folded words and stems (a word ends in a space), exceptions, and the curve."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 4.0
    offset: float = -2.0


def fold(text: str) -> str:
    """Lower-case text with look-alikes replaced, framed by spaces."""
    return f" {text.lower().translate(_FOLD)} "


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        automaton.add_word(f" {entry}", (len(entry), weight))
    for phrase in lexicon.exceptions:
        phrase = fold(phrase)
        automaton.add_word(phrase, (len(phrase) - 1, None))
    automaton.make_automaton()
    return automaton


def _density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of the lexicon entries in a folded text over the root of its length in words."""
    hits, excused = [], []
    for end, (length, weight) in automaton.iter(text) if len(automaton) else ():
        (excused if weight is None else hits).append((end - length, end, weight))
    total = sum(w for start, end, w in hits if not any(a <= start and end <= b for a, b, _ in excused))
    return total / math.sqrt(1 + text.count(" ") / 8) if total else 0.0


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            words = fold(text or "").split()
            pairs = sorted(set(zip(words, ["", *words])))
            yield pa.record_batch({"word": pa.array([w for w, _ in pairs], pa.string()),
                                   "before": pa.array([b for _, b in pairs], pa.string()),
                                   "toxic": pa.array([label] * len(pairs), pa.int32())})


def _choose(counts: Iterable[tuple[str, int, int]], share: float, tried: int) -> dict[str, float]:
    """Pick the words and stems that tell toxic texts apart, from (stem, toxic, clean) counts."""
    accepted = {}
    for stem, toxic, clean in counts:
        n = toxic + clean
        # Chance of so many toxic contexts among n, over all the stems that were tried.
        log_chance = (math.lgamma(n + 1) - math.lgamma(toxic + 1) - math.lgamma(clean + 1)
                      + toxic * math.log(share))
        if log_chance + math.log(tried) < math.log(0.01):
            accepted[stem] = (toxic, clean)
    children = defaultdict(list)
    for stem in accepted:
        children[stem[:-1]].append(stem)
    weights, open_stems = {}, [s for s in accepted if s[:-1] not in accepted]
    while open_stems:
        stem = open_stems.pop()
        toxic, clean = accepted[stem]
        longer = children[stem]
        # Go on while few longer stems hold nearly all of it: the entry ends where words fan out.
        if 0 < len(longer) <= 2 and sum(accepted[s][0] for s in longer) >= 0.9 * toxic:
            open_stems.extend(longer)
        else:
            weights[stem] = math.log((toxic + 0.5) / (clean + 0.5) * (1 - share) / share) / 4
    return weights


def _phrases(lexicon: Lexicon):
    """Each pair of neighbouring words around a lexicon entry, with the text's label."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon)
        for batch in batches:
            rows = set()
            for number, (text, label) in enumerate(zip(batch["text"].to_pylist(), batch["label"].to_pylist())):
                text = fold(text or "")
                for end, (length, _) in automaton.iter(text) if len(automaton) else ():
                    before = text[:end - length].rsplit(None, 1)[-1:]
                    word, *after = text[end - length:end + 200].split(None, 2)[:2]
                    rows.update((number, " ".join(pair), label) for pair in ([*before, word], [word, *after]) if len(pair) == 2)
            yield pa.record_batch({"phrase": pa.array([r[1] for r in rows], pa.string()),
                                   "toxic": pa.array([r[2] for r in rows], pa.int32())})
    return find


def learn_exceptions(sample: DataFrame, lexicon: Lexicon, texts: int = 3) -> tuple[str, ...]:
    """Two-word phrases around lexicon entries that at least ``texts`` clean texts hold and no toxic one."""
    found = (sample.mapInArrow(_phrases(lexicon), "phrase string, toxic int").groupBy("phrase")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where((F.col("toxic") == 0) & (F.col("n") >= texts)))
    return tuple(sorted(r.phrase for r in found.select("phrase").collect()))  # from a bounded sample


def learn_lexicon(sample: DataFrame, exceptions: Iterable[str] = ()) -> Lexicon:
    """Learn a lexicon and its exception phrases from labelled texts (``text``, ``label`` with 1 for toxic).

    The given ``exceptions`` are added to those that the sample shows.

    A word counts once for each word it follows, so that copied texts add nothing. Stems that are
    toxic more often than chance allows become entries. The sample must be bounded; what reaches
    the driver are the accepted stems and one number per text. With one class only, the lexicon is
    empty and all scores are low.
    """
    sample = materialize(sample)
    contexts = (sample.mapInArrow(_contexts, "word string, before string, toxic int")
                .groupBy("word", "before", "toxic").count()
                .groupBy(F.substring(F.concat("word", F.lit(" ")), 1, STEM).alias("word"))
                .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    contexts = materialize(contexts)
    totals = contexts.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    if not totals[0] or not totals[1]:
        return Lexicon({}, tuple(exceptions))
    stems = (contexts.select(F.explode(F.transform(
        F.sequence(F.lit(2), F.greatest(F.lit(2), F.length("word"))),
        lambda n: F.substring("word", F.lit(1), n))).alias("stem"), "toxic", "clean")
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 4 AND toxic >= 4 * clean"))
    share = totals[0] / (totals[0] + totals[1])
    lexicon = Lexicon(_choose([tuple(r) for r in stems.collect()], share, 4 * totals[2]), tuple(exceptions))
    learnt = learn_exceptions(sample, lexicon._replace(exceptions=()))
    lexicon = lexicon._replace(exceptions=(*lexicon.exceptions, *learnt))
    rows = np.array([tuple(r) for r in _densities(sample, lexicon, "label").collect()], dtype=float)
    slope, offset = _logistic(rows[:, 0], rows[:, 1])
    return lexicon._replace(slope=slope, offset=offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic curve, by Newton's steps."""
    design, beta = np.column_stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 0.05 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += step * min(1, 2 / max(np.abs(step).max(), 1e-9))
    return max(float(beta[0]), 0.0), float(beta[1])


def _densities(texts: DataFrame, lexicon: Lexicon, *columns: str) -> DataFrame:
    """The given columns of every row and the ``density`` of its ``text``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon)
        for batch in batches:
            values = [_density(fold(t.as_py() or ""), automaton) for t in batch["text"]]
            yield pa.record_batch([pa.array(values, pa.float64()), *(batch[c] for c in columns)],
                                  names=["toxic_density", *columns])
    read = texts.select(*dict.fromkeys(("text", *columns)))
    schema = T.StructType([T.StructField("toxic_density", T.DoubleType()), *(texts.schema[c] for c in columns)])
    return read.mapInArrow(score, schema)


def score_toxicity(documents: DataFrame, lexicon: Lexicon, *columns: str) -> DataFrame:
    """Score whole texts: the given ``columns`` (``doc_id`` by default) and ``toxicity`` (0 to 1).

    ``documents`` has ``text``; every row gives one row. Null and empty texts get the score of a
    text without lexicon entries. The columns must not be named ``toxicity`` or ``toxic_density``.
    """
    columns = columns or ("doc_id",)
    curve = 1 / (1 + F.exp(-(F.lit(lexicon.slope) * F.col("toxic_density") + F.lit(lexicon.offset))))
    return _densities(documents, lexicon, *columns).select(*columns, curve.alias("toxicity"))
