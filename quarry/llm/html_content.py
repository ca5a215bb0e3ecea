"""The main text of web pages, picked by boosted trees over the page's elements.

A page is read into a tree of block elements. Gradient-boosted trees score each by its tag and
attribute words, its depth and place among its siblings, and the text, link and tag density of its
subtree. The decoder then labels the whole tree at once: along any path from the root, elements are
first outside the main text, then inside, then possibly cut out of it for good. No element can
contradict the ones above and below it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize

#: Pages that the trees are fitted on at most.
SAMPLE_PAGES = 120

_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|$)"
    # A quote opens a value only after an equals sign; elsewhere it is a character like others.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*[\"']?([^\"'>]*)", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title button select option".split())
#: Tags that end an open paragraph.
_CLOSE_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header "
                     "hr main nav ol p pre section table ul".split())
_SAME = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
         "td": ("td", "th"), "th": ("td", "th")}
_TAGS = ("article", "main", "section", "div", "p", "h1", "h2", "h3", "ul", "ol", "li", "nav", "header",
         "footer", "aside", "form", "table", "blockquote", "pre", "body")
#: Attribute words by what they usually hold.
_HINTS = (frozenset("article content post main entry story text body prose".split()),
          frozenset("nav menu breadcrumb breadcrumbs pagination toolbar tabs".split()),
          frozenset("footer header masthead copyright legal".split()),
          frozenset("sidebar side aside related widget recommended rail tags".split()),
          frozenset("ad ads advert advertisement sponsor sponsored promo banner".split()),
          frozenset("comment comments reply replies discussion disqus respond".split()),
          frozenset("cookie consent notice popup modal alert newsletter subscribe share social login".split()))


_ADVERTS = _HINTS[4]


def _names(attributes: str) -> set[str]:
    """Words of the attributes that name an element."""
    return set(_WORD.findall(" ".join(_ATTRIBUTE.findall(attributes)).lower()))


class Page:
    """Block elements of a page in order, with their text."""

    def __init__(self, source: str):
        self.tags, self.parents, self.hints, self.starts = ["body"], [-1], [0], [0]
        self.links, self.marks = [0], [0]
        self.texts: list[tuple[int, str]] = []
        stack, names, linked, at = [0], ["body"], 0, 0
        advert, nested = "", 0  # an inline advert's tag, and how many of its kind are open in it
        for match in _MARKUP.finditer(source):
            if match.start() > at and not advert:
                self._text(stack[-1], source[at:match.start()], linked)
            at = match.end()
            tag = match[3] and match[3].lower()
            if not tag:
                continue
            if tag == "a":
                linked = 0 if match[2] else 1
            if tag == "br":
                self.texts.append((stack[-1], " "))
            if tag == advert:
                nested += -1 if match[2] else 1
                advert = advert if nested else ""
            elif tag in INLINE and not match[2] and not advert and match[4] and _names(match[4]) & _ADVERTS:
                advert, nested = tag, 1
            elif tag not in INLINE and tag not in VOID:
                advert = ""  # one that was never closed ends with its block
            if tag in INLINE or tag in VOID or tag in ("html", "body"):
                self.marks[stack[-1]] += 1
                continue
            if match[2]:
                if tag in names[1:]:
                    place = len(names) - 1 - names[::-1].index(tag)
                    del stack[place:], names[place:]
                self.texts.append((stack[-1], " "))
                continue
            closes = _SAME.get(tag, ("p",) if tag in _CLOSE_P else ())
            while names[-1] in closes:
                stack.pop()
                names.pop()
            self.texts.append((stack[-1], " "))
            words = _names(match[4]) if match[4] else ()
            self.hints.append(sum(1 << i for i, h in enumerate(_HINTS) if not h.isdisjoint(words)) if words else 0)
            self.parents.append(stack[-1])
            self.tags.append(tag)
            self.starts.append(match.start())
            self.links.append(0)
            self.marks.append(0)
            stack.append(len(self.tags) - 1)
            names.append(tag)
        if not advert:
            self._text(stack[-1], source[at:], linked)

    def _text(self, node: int, text: str, linked: int) -> None:
        if self.tags[node] in HIDDEN or not text:
            return
        text = html.unescape(text) if "&" in text else text
        self.texts.append((node, text))
        if linked:
            self.links[node] += len(text.strip())


def features(pages: list[Page]) -> np.ndarray:
    """One row of numbers for every element of every page."""
    sizes = np.array([len(p.tags) for p in pages])
    base = np.repeat(np.cumsum(sizes) - sizes, sizes)
    n = int(sizes.sum())
    parent = np.concatenate([p.parents for p in pages])
    root = parent < 0
    above = np.where(root, np.arange(n), parent + base)
    code = {t: i for i, t in enumerate(_TAGS)}
    tag = np.array([code.get(t, len(_TAGS)) for p in pages for t in p.tags])
    hints = np.array([h for p in pages for h in p.hints])
    own, stops, first = np.zeros(n), np.zeros(n), 0
    for page in pages:
        for node, text in page.texts:
            if text != " ":
                own[first + node] += len(text.strip())
                stops[first + node] += text.count(".") + text.count(",")
        first += len(page.tags)
    totals = np.column_stack((own, np.concatenate([p.links for p in pages]),
                              np.concatenate([p.marks for p in pages]) + 1.0, stops, np.ones(n)))
    depth, inherited, order = np.zeros(n), hints.copy(), np.zeros(n)
    children = np.zeros(n)
    ancestors = np.zeros(n, dtype=np.int64)
    for i, up in enumerate(above.tolist()):
        if up != i:
            depth[i] = depth[up] + 1
            inherited[i] |= inherited[up]
            ancestors[i] = ancestors[up] | (1 << int(tag[i]))
            order[i] = children[up]
            children[up] += 1
    for i in range(n - 1, -1, -1):
        if above[i] != i:
            totals[above[i]] += totals[i]
    text, link, marks, stop, elements = totals.T
    page_text = np.maximum(1, text[np.repeat(np.flatnonzero(root), sizes)])
    siblings = children[above]
    has = lambda *names: sum(1 << code[x] for x in names)
    flags = [(inherited >> i) & 1 for i in range(len(_HINTS))]
    kinds = [(ancestors & has(*names)) > 0 for names in
             (("article", "main"), ("nav",), ("header", "footer"), ("aside",), ("form",), ("ul", "ol"), ("p",))]
    mean = lambda x: x / np.maximum(1, text)
    return np.column_stack((
        np.log1p(text), np.log1p(own), mean(link), text / marks, mean(stop), text / elements, text / page_text,
        depth, order, siblings, order / np.maximum(1, siblings), children, np.log1p(text[above]),
        mean(link)[above], *flags, *kinds)).astype(np.float32)


class Trees:
    """Fitted boosted trees as arrays, scored for many rows at once."""

    def __init__(self, model):
        self.weights = np.array(model.treeWeights)
        self.trees = []
        for tree in model._java_obj.trees():
            nodes: list[list] = []
            self._read(tree.rootNode(), nodes)
            self.trees.append(tuple(np.array(c) for c in zip(*nodes)))

    def _read(self, node, nodes: list[list]) -> int:
        place = len(nodes)
        nodes.append([0, np.inf, place, place, node.prediction()])
        if node.subtreeDepth():
            nodes[place][:2] = node.split().featureIndex(), node.split().threshold()
            nodes[place][2] = self._read(node.leftChild(), nodes)
            nodes[place][3] = self._read(node.rightChild(), nodes)
        return place

    def score(self, rows: np.ndarray) -> np.ndarray:
        total, index = np.zeros(len(rows)), np.arange(len(rows))
        for weight, (feature, cut, left, right, value) in zip(self.weights, self.trees):
            at = np.zeros(len(rows), dtype=np.int64)
            while True:
                down = np.where(rows[index, feature[at]] <= cut[at], left[at], right[at])
                if (down == at).all():
                    break
                at = down
            total += weight * value[at]
        return total


def decode(parents: list[int], scores: list[float]) -> list[bool]:
    """The best labelling in which each path goes outside, then inside, then cut, never back."""
    n = len(parents)
    outside, inside, cut = [-s for s in scores], list(scores), [-s for s in scores]
    for i in range(n - 1, 0, -1):
        up = parents[i]
        outside[up] += max(outside[i], inside[i])
        inside[up] += max(inside[i], cut[i])
        cut[up] += cut[i]
    state = [1 if inside[0] > outside[0] else 0] * n
    for i in range(1, n):
        above = state[parents[i]]
        if above == 0:
            state[i] = 1 if inside[i] > outside[i] else 0
        else:
            state[i] = 2 if above == 2 or cut[i] > inside[i] else 1
    return [s == 1 for s in state]


def _main_texts(sources: list[str], trees: Trees) -> list[str]:
    pages = [Page(s) for s in sources]
    if not pages:
        return []
    rows = features(pages)
    # An element weighs by the text that stands in it directly.
    scores = (trees.score(rows) * (0.1 + rows[:, 1])).tolist()
    result, first = [], 0
    for page in pages:
        keep = decode(page.parents, scores[first:first + len(page.tags)])
        result.append(" ".join("".join(t if keep[node] else " " for node, t in page.texts).split()))
        first += len(page.tags)
    return result


def _dressed(source: str, other: str, number: int) -> list[tuple[str, int, int]]:
    """A page with a known article as it is and in other page designs; each with the article's span.

    From a page without one, an article is made up of its words.
    """
    found = re.search(r"<article\b[^>]*>(.*?)</article>", source, re.DOTALL | re.IGNORECASE)
    words = re.sub(r"<[^>]*>", " ", other).split()[:400] or ["more"]
    rng = np.random.default_rng(number)

    def some(low: int, high: int) -> str:
        at = int(rng.integers(0, len(words)))
        return " ".join(words[at:at + int(rng.integers(low, high))]) or words[0]

    box = lambda tag, name, body: f'<{tag} class="{name}">{body}</{tag}>' if name else f"<{tag}>{body}</{tag}>"
    menu = box("ul", "", "".join(f'<li><a href="/{i}">{some(1, 3)}</a></li>' for i in range(6)))
    comments = "".join(box("div", "comment", f"<p>{some(5, 60)}</p>") for _ in range(3))
    before = [box("nav", "", menu), box("div", "menu", menu), box("header", "", f"<p>{some(2, 9)}</p>" + menu),
              box("div", "cookie-notice", f"<p>{some(5, 30)}</p>"), box("div", "ad", some(3, 25))]
    after = [box("aside", "", f"<h3>{some(1, 4)}</h3><p>{some(5, 50)}</p>"), box("div", "sidebar", menu + some(3, 40)),
             box("section", "comments", comments), box("div", "comments", comments),
             box("form", "", f"<p>{some(2, 9)}</p><input name=q>"), box("footer", "", some(3, 25)),
             box("div", "footer", f"<p>{some(3, 25)}</p>"), box("div", "newsletter", f"<p>{some(5, 30)}</p>")]
    article = found[1] if found else f"<h1>{some(2, 9)}</h1>" + "".join(f"<p>{some(20, 90)}</p>" for _ in range(4))
    pages = [(source, found.start(), found.end())] if found else []
    for tag, name in (("div", "content"), ("main", ""), ("article", "post"), ("div", "entry-content")):
        pick = lambda parts: "".join(parts[i] for i in rng.permutation(len(parts))[:3])
        body = article + (box("div", "ad", some(3, 25)) if rng.random() < 0.3 else "")
        inner = box(tag, name, body)
        head, tail = "<html><body>" + pick(before), pick(after) + "</body></html>"
        pages.append((head + inner + tail, len(head), len(head) + len(inner)))
    return pages


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources = [s or "" for s in batch["html"].to_pylist()]
        for number, source in enumerate(sources):
            for text, start, end in _dressed(source, sources[number - 1], number):
                page = Page(text)
                advert = [False] * len(page.tags)
                for i in range(1, len(page.tags)):
                    advert[i] = advert[page.parents[i]] or bool(page.hints[i] & 0b1111110)
                label = [float(start <= s < end and not a) for s, a in zip(page.starts, advert)]
                label[0] = 0.0
                yield pa.record_batch({"values": pa.array(features([page]).tolist(), pa.list_(pa.float64())),
                                       "label": pa.array(label, pa.float64())})


def train_extractor(pages: DataFrame, rows: int = SAMPLE_PAGES) -> Trees | None:
    """Fit the trees on up to ``rows`` pages, those first whose article is marked up as such.

    Each article is also laid out in other designs, with menus, notices, comments and forms around it,
    so that the trees do not hang on one tag. Returns None if there are no pages.
    """
    marked = F.coalesce(F.lower("html").contains("<article"), F.lit(False))
    # Sorted without the pages' sources; then few ids are left.
    chosen = (pages.select("page_id", marked.alias("marked")).orderBy(F.desc("marked"), F.xxhash64("page_id"), "page_id")
              .limit(rows).select("page_id").distinct())
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id")
    data = materialize(sample.mapInArrow(_training_rows, "values array<double>, label double")
                       .select(array_to_vector("values").alias("features"), "label"))
    if data.select("label").distinct().count() < 2:
        return None
    return Trees(GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=5).fit(data))


def extract_main_text(pages: DataFrame, trees: Trees | None) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Character references are decoded, white space becomes single spaces and blocks are joined in
    page order. Null and empty pages, and pages without a main part, have an empty text. Without
    ``trees`` every text is empty. Repeated rows each give a row; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                sources = [s or "" for s in part["html"].to_pylist()]
                texts = _main_texts(sources, trees) if trees else [""] * len(sources)
                yield pa.record_batch({"page_id": part["page_id"], "url": part["url"],
                                       "text": pa.array(texts, pa.string())})
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")
