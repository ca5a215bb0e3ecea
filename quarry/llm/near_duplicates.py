"""Groups of near-duplicate documents by weighted MinHash.

Documents are compared by their five-word shingles, weighted by TF-IDF, and are linked when their
weighted Jaccard similarity reaches the threshold.

1. The document frequency of shingles is counted in ``IDF_SLOTS`` hashed slots over the whole
   corpus, so the table that every task holds has a fixed size.
2. Improved consistent weighted sampling draws one shingle in each of ``BANDS * ROWS`` hashed parts
   of a document; two documents draw the same one with the probability of their similarity.
   Documents that agree on all draws of a band are candidates.
3. Copies with the same words are one candidate. Within a band's bucket every document is first
   compared with the smallest id only, on their whole texts. That joins most groups at one pair per
   document.
4. Buckets that still hold several groups are chained into neighbourhoods, and within one all texts
   are compared with each other, so no candidate is left out. A task takes two blocks of texts and
   finds all their similarities at once by a matrix product.
5. A neighbourhood of more than a block, such as all texts with one licence, is thinned first. Its
   shingles are split into common and rare ones. Similar texts share a rare shingle, by which they
   are found, or both consist almost wholly of common ones. Of the latter, those with the same
   common shingles are led by the text with the least besides: whatever is similar to one of them is
   similar to the leader too, so each text is compared with leaders only. The texts are dealt by
   total weight, as those of similar documents are close.
6. Links are closed into groups.

Tables that grow with the corpus are merged when joined: broadcasting them would gather each on the
driver first. Only tables of a bounded size are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.membership import key_filter, passes
from quarry.llm.words import Words, hash_words, mix, row_blocks, sequence_hashes, spans, text_buffer
from quarry.session import materialize

SHINGLE = 5
#: Slots of the document-frequency table (a power of two).
IDF_SLOTS = 1 << 18
#: A pair at similarity 0.8 shares one of 48 bands of 8 draws with probability 0.9998.
BANDS, ROWS = 48, 8
#: Texts, and bytes of text, in a block; a task compares two blocks.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 4 << 20
#: A text that makes up more than this part (one in so many) of all documents is often copied.
OFTEN_COPIED = 1000
#: Shingles in more texts of large neighbourhoods than this are common.
COMMON = 32

_IDF_BLOCK = 1 << 12
#: Shingles in more texts of a task than this are multiplied as a matrix, others paired one by one.
_RARE = 16
_MATRIX_COLUMNS = 2048


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle; a text with fewer words is one shingle."""
    starts, hashes = spans(words, size)
    text = words.text_of_word()[starts]
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        text = np.concatenate((text, short))
        hashes = np.concatenate((hashes, sequence_hashes(words)[short]))
    return text, hashes


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - 18)).astype(np.int64)


def _bag(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts, in order of text."""
    text, hashes = _shingles(words, size)
    order = np.lexsort((hashes, text)) if len(words.bounds) > 2 else np.argsort(hashes)
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return text[first], hashes[first], np.diff(np.append(first, len(text)))


def _bags(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """First and last row of each block of texts, and its bag, with texts numbered from 0."""
    data, offsets = text_buffer(texts)
    for start, stop in row_blocks(offsets):
        cut = offsets[start:stop + 1]
        yield start, stop, *_bag(hash_words(data[cut[0]:cut[-1]], cut - cut[0]), size)


def _elements(shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A hash for the k-th occurrence of each shingle in a text, so that a text holds none twice."""
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return mix(np.repeat(shingle, count) + mix(nth))


def _count_slots(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(IDF_SLOTS, dtype=np.int64), 0
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for start, stop in row_blocks(offsets):
                cut = offsets[start:stop + 1]
                words = hash_words(data[cut[0]:cut[-1]], cut - cut[0])
                text, hashes = _shingles(words, size)
                seen = np.unique(text * IDF_SLOTS + _slots(hashes))
                total += np.bincount(seen % IDF_SLOTS, minlength=IDF_SLOTS)
                texts += int((np.diff(words.bounds) > 0).sum())
        blocks = total.reshape(-1, _IDF_BLOCK)
        yield pa.record_batch({
            "block": pa.array(range(-1, len(blocks)), pa.int32()),
            "counts": pa.array([np.array([texts]).tobytes(), *(b.tobytes() for b in blocks)], pa.binary())})
    return count


def _add_counts(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x, np.int64) for x in table["counts"].to_pylist()], axis=0)
    return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def shingle_idf(documents: DataFrame, size: int = SHINGLE) -> np.ndarray:
    """Inverse document frequency of each hashed slot over all texts: ``IDF_SLOTS`` numbers."""
    blocks = (documents.select("text").mapInArrow(_count_slots(size), "block int, counts binary")
              .groupBy("block").applyInArrow(_add_counts, "block int, counts binary").collect())
    counts = {r.block: np.frombuffer(bytes(r.counts), np.int64) for r in blocks}
    texts = int(counts.pop(-1, np.zeros(1))[0])
    if not counts:
        return np.ones(IDF_SLOTS, dtype=np.float32)
    seen = np.concatenate([counts[b] for b in sorted(counts)])
    return (1 + np.log((1 + texts) / (1 + seen))).astype(np.float32)


def _unit(seed: np.ndarray, draw: int) -> np.ndarray:
    """Uniform numbers in (0, 1), one for each shingle and draw."""
    return ((mix(seed + np.uint64(draw * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(40)).astype(np.float32)
            + np.float32(0.5)) * np.float32(2.0 ** -24)


def _draws(words: Words, size: int, idf: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """One consistent weighted sample for each hashed part of each text (rows: texts), and the
    total weight of each text."""
    texts = len(words.bounds) - 1
    text, shingle, count = _bag(words, size)
    weight = count * idf[_slots(shingle)]
    total = np.bincount(text, weight, texts)
    weight = np.log(weight)
    rate = -np.log(_unit(shingle, 1) * _unit(shingle, 2))
    level = np.floor(weight / rate + (shift := _unit(shingle, 3)))
    rank = np.log(-np.log(_unit(shingle, 4) * _unit(shingle, 5))) - rate * (level - shift) - rate
    cell = text * parts + (mix(shingle + np.uint64(6)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((rank, cell))
    cells, first = np.unique(cell[order], return_index=True)
    best = order[first]
    drawn = np.zeros(texts * parts, dtype=np.uint64)
    drawn[cells] = mix(shingle[best] + mix(level[best].astype(np.int64).view(np.uint64)))
    filled = np.zeros(texts * parts, dtype=bool)
    filled[cells] = True
    drawn, filled = drawn.reshape(texts, parts), filled.reshape(texts, parts)
    # A part without shingles borrows from the next filled one in an order of its own.
    has = filled.any(axis=1)
    row, part = np.nonzero(~filled & has[:, None])
    probe = np.random.default_rng(7).permuted(np.tile(np.arange(parts), (parts, 1)), axis=1)
    for attempt in range(parts):
        if not len(row):
            break
        source = probe[part, attempt]
        ready = filled[row, source]
        drawn[row[ready], part[ready]] = drawn[row[ready], source[ready]]
        row, part = row[~ready], part[~ready]
    return drawn, total


def _sketch(size: int, idf, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = (np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            for start, stop in row_blocks(offsets):
                cut = offsets[start:stop + 1]
                words = hash_words(data[cut[0]:cut[-1]], cut - cut[0])
                drawn, total = _draws(words, size, idf.value, bands * rows)
                drawn = mix(drawn) * weights
                keys = mix(drawn.reshape(-1, bands, rows).sum(axis=2, dtype=np.uint64)).view(np.int64)
                empty = np.diff(words.bounds) == 0
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, keys.size + 1, bands), pa.int32()), pa.array(keys.ravel()))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][start:stop],
                    "same_words": pa.array(sequence_hashes(words).view(np.int64), mask=empty),
                    "weight": pa.array(total, pa.float64()), "n_bytes": pa.array(np.diff(cut), pa.int64()),
                    "bands": lists})
    return sketch


def _verify(size: int, idf, threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [text_buffer(batch[c]) for c in ("text_a", "text_b")]
            n = batch.num_rows
            shared, total = np.zeros(n), np.zeros(n)
            for start, stop in row_blocks(sides[0][1] + sides[1][1]):
                pairs, shingles, weights = [], [], []
                for data, offsets in sides:
                    cut = offsets[start:stop + 1]
                    pair, shingle, count = _bag(hash_words(data[cut[0]:cut[-1]], cut - cut[0]), size)
                    pairs.append(pair + start)
                    shingles.append(shingle)
                    weights.append(count * idf.value[_slots(shingle)].astype(np.float64))
                pair, shingle, weight = map(np.concatenate, (pairs, shingles, weights))
                total += np.bincount(pair, weight, n)
                order = np.lexsort((shingle, pair))
                pair, shingle, weight = pair[order], shingle[order], weight[order]
                both = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
                shared += np.bincount(pair[both], np.minimum(weight[both], weight[both + 1]), n)
            similarity = shared / np.maximum(total - shared, 1e-12)
            yield pa.record_batch({"a": batch["a"], "b": batch["b"], "similarity": pa.array(similarity)}
                                  ).filter(pa.array(similarity >= threshold - 1e-9))
    return verify


def _shared_weight(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, weight: np.ndarray,
                   texts: int, left: int, right: int) -> np.ndarray:
    """Weight that texts before ``left`` (rows) share with texts from ``right`` on (columns).

    Only entries whose row is the earlier text are whole.
    """
    text, weight, element = np.repeat(text, count), np.repeat(weight, count), _elements(shingle, count)
    order = np.lexsort((text, element))
    text, weight, element = text[order], weight[order], element[order]
    first = np.flatnonzero(np.concatenate(([True], element[1:] != element[:-1])))
    spread = np.diff(np.append(first, len(element)))
    often = np.repeat(spread > _RARE, spread)
    shared = np.zeros(texts * texts)
    row, value, key = text[~often], weight[~often], element[~often]
    for step in range(1, _RARE):
        at = np.flatnonzero(key[step:] == key[:-step])
        if not len(at):
            break
        shared += np.bincount(row[at] * texts + row[at + step], value[at], texts * texts)
    shared = shared.reshape(texts, texts)[:left, right:]
    row, value = text[often], np.sqrt(weight[often])
    column = np.repeat(np.arange((spread > _RARE).sum()), spread[spread > _RARE])
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _MATRIX_COLUMNS):
        a, b = np.searchsorted(column, (start, start + _MATRIX_COLUMNS))
        block = np.zeros((texts, _MATRIX_COLUMNS))
        block[row[a:b], column[a:b] - start] = value[a:b]
        shared += block[:left] @ block[right:].T
    return shared


def _first_connected(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest number that each of ``n`` is connected with by the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            return label


def _link_blocks(size: int, idf, threshold: float):
    """Compare all texts of one block with all of another, or of one block with each other."""
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("id", "ascending")])
        ids, block = table["id"].to_numpy(), table["block"].to_numpy()
        n = len(ids)
        left, right = n, 0
        if table["low"][0] != table["high"][0]:
            left = right = int((block == table["low"][0].as_py()).sum())
        bags = [(text + start, *bag) for start, _, text, *bag in _bags(table["text"], size)]
        text, shingle, count = map(np.concatenate, zip(*bags))
        weight = idf.value[_slots(shingle)].astype(np.float64)
        total = np.bincount(text, count * weight, n)
        shared = _shared_weight(text, shingle, count, weight, n, left, right)
        union = np.maximum(total[:left, None] + total[None, right:] - shared, 1e-12)
        a, b = np.nonzero(shared >= (threshold - 1e-9) * union)
        b += right
        a, b = a[a < b], b[a < b]
        first = _first_connected(a, b, n)
        linked = np.flatnonzero(first < np.arange(n))
        return pa.table({"a": pa.array(ids[first[linked]], pa.int64()), "b": pa.array(ids[linked], pa.int64())})
    return link


def _keep_listed(bitmap):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.filter(pa.array(passes(bitmap.value, keys))).select(["doc_id", "text"])
    return keep


def _texts_of(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of at least the documents in ``ids`` (``doc_id``)."""
    bitmap = documents.sparkSession.sparkContext.broadcast(
        key_filter(ids.select(F.xxhash64("doc_id").alias("key")), "key"))
    return (documents.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
            .mapInArrow(_keep_listed(bitmap), "doc_id long, text string"))


def _similar_pairs(pairs: DataFrame, documents: DataFrame, size: int, idf, threshold: float) -> DataFrame:
    """The candidate pairs (``a``, ``b``) whose whole texts reach the threshold."""
    pairs = materialize(pairs)
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), documents)
    return materialize(
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_verify(size, idf, threshold), "a long, b long, similarity double"))


def _count_elements(size: int):
    def count_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, shingle, count in _bags(batch["text"], size):
                element, texts = np.unique(_elements(shingle, count), return_counts=True)
                yield pa.record_batch({"element": pa.array(element.view(np.int64)), "texts": pa.array(texts)})
    return count_elements


def _split_elements(size: int, idf, common, threshold: float):
    """List each text's first rare elements and, if the rare ones weigh little, sign the common ones."""
    slack = 1 - threshold + 1e-6

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, text, shingle, count in _bags(batch["text"], size):
                n = stop - start
                weight = np.repeat(idf.value[_slots(shingle)].astype(np.float64), count)
                text, element = np.repeat(text, count), _elements(shingle, count)
                often = passes(common.value, element)
                total = np.bincount(text, weight, n)
                signature = np.zeros(n, dtype=np.uint64)
                np.add.at(signature, text[often], mix(element[often]))
                # Texts can only be similar if they share an element before the last 80 % of weight.
                order = np.lexsort((element, text))
                order = order[~often[order]]
                text, weight, element = text[order], weight[order], element[order]
                rare = np.bincount(text, weight, n)
                before = np.cumsum(weight) - weight - (np.cumsum(rare) - rare)[text]
                listed = before <= slack * total[text]
                ends = np.cumsum(np.bincount(text[listed], minlength=n))
                yield pa.record_batch({
                    "id": batch["id"][start:stop],
                    "rare": pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                                     pa.array(element[listed].view(np.int64))),
                    "rare_weight": pa.array(rare),
                    "signature": pa.array(signature.view(np.int64), mask=rare > slack * total)})
    return split


def _thin(crowded: DataFrame, documents: DataFrame, size: int, idf, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links between texts of large neighbourhoods that share rare shingles, and the texts still to be
    compared with the leaders among them (``id``, ``leads``).

    ``crowded`` has the columns of ``_neighbourhood_links``.
    """
    spark = crowded.sparkSession
    texts = materialize(_texts_of(crowded.select(F.col("id").alias("doc_id")), documents)
                        .join(crowded.select(F.col("id").alias("doc_id")).hint("merge"), "doc_id"))
    counts = (texts.select("text").mapInArrow(_count_elements(size), "element long, texts long")
              .groupBy("element").agg(F.sum("texts").alias("texts")))
    # Any split into common and rare is right, so keys that pass the filter by chance do no harm.
    common = spark.sparkContext.broadcast(key_filter(counts.where(F.col("texts") > COMMON), "element"))
    parts = materialize(
        texts.withColumnRenamed("doc_id", "id")
        .mapInArrow(_split_elements(size, idf, common, threshold),
                    "id long, rare array<long>, rare_weight double, signature long")
        .join(crowded.select("id", "component", "group_id").hint("merge"), "id"))

    # At most COMMON texts share a rare element. Pairs within a group need no further link.
    sharing = (parts.select(F.struct("group_id", "id").alias("text"), F.explode("rare").alias("element"))
               .groupBy("element").agg(F.collect_list("text").alias("texts"))
               .where(F.array_min("texts.group_id") < F.array_max("texts.group_id")))
    pairs = (sharing.select("texts", F.explode("texts").alias("a")).select("a", F.explode("texts").alias("b"))
             .where("a.id < b.id AND a.group_id <> b.group_id").select("a.id", "b.id").toDF("a", "b").distinct())
    bands = crowded.select("id", "bands").hint("merge")
    pairs = (pairs.join(bands.toDF("a", "bands_a"), "a").join(bands.toDF("b", "bands_b"), "b")
             .where(F.arrays_overlap("bands_a", "bands_b")).select("a", "b"))
    links = _similar_pairs(pairs, texts, size, idf, threshold).select("a", "b")

    alike = parts.where("signature IS NOT NULL")
    leaders = (alike.groupBy("component", "signature").agg(F.min(F.struct("rare_weight", "id")).alias("least"))
               .select("least.id", F.lit(True).alias("leads")))
    return links, alike.select("id").join(leaders.hint("merge"), "id", "left").fillna(False, "leads")


def _blocks(of: str = "true") -> Column:
    """Blocks needed by the texts of a group for which the condition holds."""
    size = F.when(F.expr(of), F.col("n_bytes")).otherwise(0)
    return F.ceil(F.greatest(F.count_if(F.expr(of)) / BLOCK_TEXTS, F.sum(size) / BLOCK_BYTES))


def _neighbourhood_links(near: DataFrame, documents: DataFrame, size: int, idf, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar documents within each neighbourhood.

    ``near`` has ``id``, its neighbourhood ``component``, its group so far (``group_id``), its
    ``bands``, its total ``weight`` and ``n_bytes``.
    """
    near = materialize(near)
    # Small neighbourhoods share tasks. In a large one a text meets those of its own class of
    # weight and of the next ones; texts further apart cannot reach the threshold.
    bundles = 4 * int(near.agg(_blocks()).first()[0] or 1)
    large = (near.groupBy("component").agg(_blocks().alias("blocks")).where("blocks > 1")
             .select("component", F.lit(True).alias("large")))
    near = near.join(F.broadcast(large), "component", "left").withColumn("leads", F.lit(True))
    links = None
    if not large.isEmpty():
        links, rest = _thin(near.where("large"), documents, size, idf, threshold)
        near = near.where("large IS NULL").unionByName(near.where("large").drop("leads").join(rest.hint("merge"), "id"))
        near = materialize(near.drop("bands"))
    level = F.floor(F.log("weight") / (math.log(1 / threshold) + 1e-6))
    party = lambda owner, level: F.struct(owner.alias("owner"), level.cast("long").alias("level"))
    parties = (near.select("id", "n_bytes", "leads", F.explode(
        F.when(F.col("large"), F.array(*(party(F.col("component"), x) for x in (level, level - 1))))
        .otherwise(F.array(party(F.pmod(F.xxhash64("component"), F.lit(bundles)), F.lit(-2))))).alias("party")))
    # Blocks of leaders come first and meet all blocks; the others meet those of leaders only.
    split = (parties.groupBy("party").agg(_blocks("leads").alias("first"), _blocks("NOT leads").alias("more"))
             .where("first <> 1 OR more > 0"))
    place = F.xxhash64("id")
    dealt = (parties.join(F.broadcast(split), "party", "left").fillna({"first": 1, "more": 0}).where("first > 0")
             .withColumn("block", F.when(F.col("leads"), F.pmod(place, "first"))
                         .otherwise(F.col("first") + F.pmod(place, "more")))
             .withColumn("other", F.explode(F.sequence(
                 F.lit(0).cast("long"), F.col("first") - 1 + F.when(F.col("leads"), F.col("more")).otherwise(0))))
             .select("id", "party.owner", "party.level", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    texts = _texts_of(near.select(F.col("id").alias("doc_id")), documents)
    compared = materialize(dealt.join(texts.withColumnRenamed("doc_id", "id").hint("merge"), "id")
                           .groupBy("owner", "level", "low", "high")
                           .applyInArrow(_link_blocks(size, idf, threshold), "a long, b long"))
    return compared if links is None else compared.union(links)


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.8, shingle: int = SHINGLE,
                          bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Assign every document to its group of near duplicates.

    ``documents`` has ``doc_id`` (a unique long) and ``text``; other columns are ignored. Words are
    runs of letters, digits and non-ASCII characters, compared without case for A-Z.

    Returns ``doc_id`` and ``group_id``, the smallest ``doc_id`` of the group, which is its own for a
    document without near duplicates. Documents with the same words are always in one
    group; a text of fewer than ``shingle`` words only ever matches the same words. Null and
    wordless texts are in no group but their own. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    idf = spark.sparkContext.broadcast(shingle_idf(documents, shingle))
    sketches = materialize(documents.mapInArrow(_sketch(shingle, idf, bands, rows),
                                                "doc_id long, same_words long, weight double, n_bytes long, "
                                                "bands array<long>"))
    copies = materialize(
        sketches.where("same_words IS NOT NULL").groupBy("same_words")
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("weight").alias("weight"),
             F.max("n_bytes").alias("n_bytes"), F.count("*").alias("copies")))
    members = copies.select("first_id", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("first_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(leaders.select("band", "a").hint("merge"), "band"))
    pairs = members.select("a", F.col("first_id").alias("b")).where("a < b").distinct()
    links = _similar_pairs(pairs, documents, shingle, idf, threshold)
    groups = connected_components(links)

    mixed = (members.join(groups.withColumnRenamed("id", "first_id").hint("merge"), "first_id", "left")
             .groupBy("band").agg(F.min(F.coalesce("component", "first_id")).alias("low"),
                                  F.max(F.coalesce("component", "first_id")).alias("high"))
             .where("low < high").select("band"))
    near = connected_components(members.join(mixed.hint("merge"), "band").select("a", F.col("first_id").alias("b")))
    near = (near.join(copies.select(F.col("first_id").alias("id"), "bands", "weight", "n_bytes").hint("merge"), "id")
            .join(groups.withColumnRenamed("component", "group_id").hint("merge"), "id", "left")
            .withColumn("group_id", F.coalesce("group_id", "id")))
    more = _neighbourhood_links(near, documents, shingle, idf, threshold)
    groups = connected_components(links.select("a", "b").union(more))

    found = (copies.select("same_words", "first_id", "copies")
             .join(groups.withColumnRenamed("id", "first_id").hint("merge"), "first_id", "left")
             .select("same_words", "copies", F.coalesce("component", "first_id").alias("group_id")))
    # Fewer than OFTEN_COPIED texts can have so many copies; theirs are not gathered in one task.
    often = F.broadcast(found.where(F.col("copies") * OFTEN_COPIED > sketches.count()).drop("copies"))
    rows = sketches.select("doc_id", "same_words")
    others = rows.join(often, "same_words", "left_anti").where("same_words IS NOT NULL")
    return (rows.where("same_words IS NULL").select("doc_id", F.col("doc_id").alias("group_id"))
            .union(rows.join(often, "same_words").select("doc_id", "group_id"))
            .union(others.join(found.hint("merge"), "same_words").select("doc_id", "group_id")))
