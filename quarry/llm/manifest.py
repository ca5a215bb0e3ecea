"""A Merkle tree over a corpus: one root hash that commits to every document, with proofs.

Each source's documents are the leaves of a subtree, in order of their ids, and the sources' roots
are the leaves of the tree above. Every node is labelled by the interval of leaf ranks that it
covers, so no pointers are stored: an ancestor's interval contains a node's interval, and a node's
siblings are what is left of its parent's interval.

Levels are taken in buckets of ``LEVELS``. A block holds the nodes of one bucket over ``WIDTH``
consecutive members, and the blocks' tops are the members of the next bucket. Blocks join the
ancestors of the next bucket by containment: the interval of ranks that holds theirs. So a tree over
billions of leaves takes a few shuffles, and no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

#: Children of a node, and levels and members of a block.
FANOUT, LEVELS = 3, 6
WIDTH = FANOUT ** LEVELS

STEP = "struct<before: string, after: string>"


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """Hash of a row: every value as its UTF-8 length, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return _digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``rank`` within its ``tree`` (from 0) and the tree's ``size``.

    Rows are sorted over all tasks and counted there. Only the number of rows that a task holds of
    each tree is summed up over tasks, so a large tree is spread like any other rows.
    """
    order = ["tree", *order]
    placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)  # the upper bits number the task
    earlier = Window.partitionBy("tree").orderBy("part")
    runs = (placed.groupBy("tree", part.alias("part")).agg(F.min("at").alias("start"), F.count("*").alias("n"))
            .select("tree", "part", "start", (F.sum("n").over(earlier) - F.col("n")).alias("before"),
                    F.sum("n").over(Window.partitionBy("tree")).alias("size")))
    return (placed.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("rank", F.col("at") - F.col("start") + F.col("before")).drop("at", "part", "start", "before"))


def _parents(nodes: Column) -> Column:
    """Hash every ``FANOUT`` consecutive nodes."""
    starts = F.sequence(F.lit(1), F.size(nodes), F.lit(FANOUT))
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(nodes, i, FANOUT), ""), 256))


def _blocks(members: DataFrame) -> DataFrame:
    """Blocks of members with the nodes of each of their levels.

    ``size`` is the number of nodes that the tree has on a level; where one is left, it stays.
    """
    blocks = (members.withColumn("member", F.struct("rank", *(c for c in members.columns if c not in ("tree", "rank", "size"))))
              .groupBy("tree", "size", F.floor(F.col("rank") / WIDTH).alias("block"))
              .agg(F.sort_array(F.collect_list("member")).alias("members"))  # at most WIDTH
              .withColumn("level_0", F.col("members.digest")).withColumn("size_0", F.col("size")))
    for k in range(LEVELS):
        more = F.col(f"size_{k}") > 1
        blocks = blocks.withColumns({
            f"level_{k + 1}": F.when(more, _parents(F.col(f"level_{k}"))).otherwise(F.col(f"level_{k}")),
            f"size_{k + 1}": F.ceil(F.col(f"size_{k}") / FANOUT)})
    return materialize(blocks)


def _steps(offset: Column) -> Column:
    """The siblings of a block's member and of its ancestors within the block, lowest first."""
    steps = []
    for k in range(LEVELS):
        node = F.floor(offset / FANOUT ** k).cast("int")
        first = node - node % FANOUT  # the parent covers [first, first + FANOUT); what is not the node's own:
        nodes = F.col(f"level_{k}")
        before, after = F.slice(nodes, first + 1, node - first), F.slice(nodes, node + 2, first + FANOUT - 1 - node)
        steps.append(F.when(F.col(f"size_{k}") > 1, F.struct(F.array_join(before, "").alias("before"),
                                                              F.array_join(after, "").alias("after"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def attach_proofs(members: DataFrame, largest: int, joined: bool = False) -> DataFrame:
    """Add to each member the path to the root.

    ``members`` has ``tree``, ``rank``, ``size`` (as ``ranked`` gives them), ``digest`` and any other
    columns; ``largest`` is the greatest ``size``. Adds ``subroot`` (the top of the member's tree),
    ``root`` and ``path``: the hashes that stand ``before`` and ``after`` the member among the children
    of its parent, then those beside the parent, and so on. With ``joined``, the trees' tops are in
    their turn the leaves of one tree, in order of ``tree``; else each tree's top is its root.
    """
    blocks = _blocks(members)
    tops = blocks.select("tree", F.col("block").alias("rank"), F.col(f"size_{LEVELS}").alias("size"),
                         F.col(f"level_{LEVELS}")[0].alias("digest"))
    if largest > WIDTH:
        above = attach_proofs(tops, -(-largest // WIDTH), joined)
    elif joined:
        leaves = ranked(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
        above = (attach_proofs(leaves, leaves.count())
                 .select(F.col("name").alias("tree"), F.lit(0).alias("rank"), F.col("digest").alias("subroot"),
                         "root", "path"))
    else:
        above = tops.select("tree", "rank", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                            F.array().cast(f"array<{STEP}>").alias("path"))
    return (blocks.join(above.select("tree", F.col("rank").alias("block"), "subroot", "root", F.col("path").alias("onward")),
                        ["tree", "block"])
            .select("*", F.posexplode("members").alias("offset", "member"))
            .select("tree", *(F.col("member")[c].alias(c) for c in members.columns if c not in ("tree", "size")),
                    "subroot", "root", F.concat(_steps(F.col("offset")), "onward").alias("path")))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf hash leads to along its path."""
    return F.aggregate(path, leaf, lambda node, step: _digest(step["before"], node, step["after"]))


def build_manifest(documents: DataFrame, *keep: str) -> DataFrame:
    """The corpus's root hash and each document's proof that it is part of it.

    ``documents`` has ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; name other columns in
    ``keep`` to return them too. Returns ``doc_id``, ``leaf``, ``subroot`` (the source's hash), ``root``
    and ``path`` (see ``attach_proofs``); ``fold`` checks a leaf against the root. Documents without a
    source form one of their own, which comes first; sources are ordered by their UTF-8 bytes.

    Every row is a leaf: rows that share an id are ordered by their hash, equal rows are leaves side
    by side, and a null id comes first. An empty table gives an empty result.
    """
    leaf = leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = ranked(documents.select(tree.alias("tree"), "doc_id", leaf.alias("digest"), *keep), ["doc_id", "digest"])
    largest = leaves.agg(F.max("size")).first()[0] or 0
    return (attach_proofs(leaves, largest, joined=True)
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", *keep))
