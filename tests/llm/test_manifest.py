"""The corpus's hash tree against one that is built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, rank string, tree int, path int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def path(tree, at):
    steps = []
    for nodes in tree[:-1]:
        first = at - at % 3
        steps.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        at //= 3
    return steps


@pytest.fixture(scope="module", params=[(6, 3), (1, 3), (2, 3)], ids=["wide blocks", "one level", "two levels"])
def block_levels(request):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(manifest, "LEVELS", request.param[0])
        patch.setattr(manifest, "WIDTH", 3 ** request.param[0])
        yield request.param[0]


def test_proofs_match_a_plain_tree(spark, block_levels):
    sizes = {"hot": 100, "b": 28, "é": 9, "B": 10, "one": 1, "": 3, None: 4}
    rows, number = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            number += 1
            text = [None, "", "a\nb", "ü" * number][number % 4]
            rows.append((number * 7919 % 1000, source, None if number % 5 == 0 else "en", number, text, "x", 1, 2))
    rows.append(rows[0])  # a repeated row is a leaf of its own
    by_source = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sizes}
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf(r) for r in by_source[s]]) for s in sizes}
    above = levels([trees[s][-1][0] for s in names])
    want = [(r[0], leaf(r), trees[s][-1][0], above[-1][0], tuple(path(trees[s], i) + path(above, names.index(s))), r[3])
            for s in sizes for i, r in enumerate(by_source[s])]
    got = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA), "n_chars")
    checked = got.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, tuple(tuple(s) for s in r.path), r.n_chars) for r in checked) == sorted(want)
    assert all(r.folded == r.root for r in checked)


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([(None, None, None, None, None, "x", 1, 2)], SCHEMA)
    row = manifest.build_manifest(one).first()
    assert row.leaf == row.subroot == row.root == sha("-----") and row.path == []
    assert manifest.build_manifest(one.limit(0)).count() == 0
