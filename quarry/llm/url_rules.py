"""Judging URLs by pattern rules.

A rule is a host and a path prefix (``example.org/es/``) that fits the host and its subdomains, or,
with ``word=True``, a word anywhere in the URL. Each rule is indexed by the rarest of the literal
tokens that any URL it fits must contain. A URL's own tokens then fetch the few candidate rules, and
only those run their regular expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = "[0-9A-Za-z\\x80-\\x{10FFFF}]+"
_token = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_url = re.compile(r"^.*?://([^/?#]*)([^?#]*)", re.DOTALL)
_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Rule(NamedTuple):
    pattern: str
    verdict: str
    word: bool = False

    def regex(self) -> re.Pattern:
        literal = re.escape(self.pattern)
        if self.word:
            return re.compile(rf"(?:.*[^0-9A-Za-z\x80-\U0010ffff])?{literal}(?![0-9A-Za-z\x80-\U0010ffff])", re.DOTALL)
        return re.compile(rf"(?:[^/]*\.)?{literal}", re.DOTALL)

    def tokens(self) -> list[str]:
        """Tokens that every fitting URL has; one that the pattern may cut short is left out."""
        found = list(_token.finditer(self.pattern))
        return [m[0] for m in found if self.word or m.end() < len(self.pattern)]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    match = _url.match(url or "")
    return (match[1].translate(_lower), match[2]) if match else ("", "")


def token_counts(urls: DataFrame, rules: Iterable[Rule], column: str = "url") -> dict[str, int]:
    """How many URLs of the table hold each token of the rules (at most one number per token)."""
    wanted = sorted({t for rule in rules for t in rule.tokens()})
    if not wanted:
        return {}
    words = F.array_distinct(F.regexp_extract_all(F.col(column), F.lit(f"({_TOKEN})")))
    rows = (urls.select(F.explode(F.array_intersect(words, F.array(*map(F.lit, wanted)))).alias("token"))
            .groupBy("token").count().collect())
    return {t: 0 for t in wanted} | {r.token: r["count"] for r in rows}


def _index(rules: Iterable[Rule], counts: dict[str, int]) -> tuple[dict[str, list], list]:
    index, always = defaultdict(list), []
    for rule in rules:
        entry = (len(rule.pattern), rule, rule.regex())
        tokens = rule.tokens()
        (index[min(tokens, key=lambda t: (counts.get(t, 0), t))] if tokens else always).append(entry)
    return dict(index), always


def judge_urls(urls: DataFrame, rules: list[Rule], default: str = "allow", id_column: str = "page_id",
               column: str = "url") -> DataFrame:
    """Apply the rules to every URL.

    The longest fitting host rule decides; without one, the longest fitting word rule; without
    either, ``default``. The rules must fit in memory, as they are sent to every task.

    Returns the id, ``host``, ``path``, ``rule`` (the host rule that decided, else null), ``word``
    (the word rule that decided, else null) and ``verdict``. A null URL, or one without ``://``, has
    an empty host and path, which no rule fits. Repeated rows each give a row.
    """
    index, always = _index(rules, token_counts(urls, rules, column))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for url in batch[column].to_pylist():
                host, path = split_url(url)
                place = host + path
                best = {False: (0, None), True: (0, None)}
                for entries in (always, *(index[t] for t in set(_token.findall(place)) if t in index)):
                    for length, rule, regex in entries:
                        if length > best[rule.word][0] and regex.match(place):
                            best[rule.word] = (length, rule)
                exact, word = best[False][1], best[True][1]
                rows.append((host, path, exact and exact.pattern, word.pattern if word and not exact else None,
                             (exact or word).verdict if exact or word else default))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([batch[id_column], *(pa.array(c, pa.string()) for c in columns)],
                                  names=[id_column, "host", "path", "rule", "word", "verdict"])
    kind = urls.schema[id_column].dataType.simpleString()
    return urls.select(id_column, column).mapInArrow(
        judge, f"{id_column} {kind}, host string, path string, rule string, word string, verdict string")
