from __future__ import annotations

import hashlib
import random

import pytest
from llm.rows import documents
from pyspark.sql import functions as F
from tally.llm import manifest


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str]):
    """The root of some nodes, and for each of them its siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for path, i in zip(paths, at):
            path.append((runs[i // 3][: i % 3], runs[i // 3][i % 3 + 1 :]))
        nodes, at = [h(*run) for run in runs], [i // 3 for i in at]
    return nodes[0], paths


def by_hand(docs: list[tuple]) -> dict:
    """``doc_id -> (leaf, subroot, root, proof digest, folded root)``; a document ends with its received text."""
    groups: dict = {}
    for d in sorted(docs, key=lambda d: d[0]):
        groups.setdefault(d[1], []).append(d)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf(*d[:5]) for d in groups[g]]) for g in order}
    root, above = climb([trees[g][0] for g in order])
    found = {}
    for g, top in zip(order, above):
        for d, path in zip(groups[g], trees[g][1]):
            node = leaf(*d[:4], d[5])
            for left, right in path + top:
                node = h(*left, node, *right)
            proof = h(*(x for left, right in path + top for x in left + right))
            found[d[0]] = (leaf(*d[:5]), trees[g][0], root, proof, node)
    return found


def check(spark, docs: list[tuple]):
    table = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string, received string")
    rows = manifest.verify_copies(table.repartition(5), "received").collect()
    expected = by_hand(docs)
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) == expected[r.doc_id]
        assert r.verified == (r.folded_root == r.root)
    return rows


@pytest.mark.parametrize("levels", [7, 2])
def test_roots_and_proofs(spark, monkeypatch, levels):
    # With two levels to a block, this table needs three passes.
    monkeypatch.setattr(manifest, "LEVELS", levels)
    pick = random.Random(levels)
    sources = ["web"] * 5 + [None, "", "é", "z", "books", "Books"]
    docs = []
    for i in range(700):
        text = pick.choice([None, "", "a\nb", "é" * i])
        docs.append((i * 3, pick.choice(sources), pick.choice(["en", None]), pick.choice([i, None]), text, text and text.replace("\n", "")))
    rows = check(spark, docs)
    assert {r.verified for r in rows} == {True, False}


def test_odd_tables(spark):
    assert [r.verified for r in check(spark, [(1, "s", None, None, None, None)])] == [True]
    docs = documents(spark, [])
    assert manifest.build_manifest(docs, F.sha2("text", 256)).collect() == []
    # Two equal rows, two rows of one id, and two without an id.
    texts = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, None)]
    table = spark.createDataFrame(texts, "place long, group string").withColumn("path", F.lit("p"))
    found = manifest.build_manifest(table, manifest.leaf_digest(F.col("group")), "path", "place")
    rows = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(rows) == 6 and len({r.root for r in rows}) == 1 and all(r.folded == r.root for r in rows)


def test_storage_order_does_not_change_the_root(spark):
    docs = documents(spark, ["t" * (i % 7) for i in range(400)])
    digest = manifest.leaf_digest(*[F.col(c) for c in manifest.COLUMNS])
    roots = {manifest.build_manifest(d, digest).first().root for d in (docs, docs.orderBy(F.desc("doc_id")).repartition(3))}
    assert len(roots) == 1
