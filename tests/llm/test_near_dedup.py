from __future__ import annotations

import random
from collections import Counter

import pytest
from llm.rows import DOCS, by_id, documents
from tally.llm.near_dedup import _bags, _differing_bits, _sharing_rare_units, near_duplicates


def bag(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def brute_force(texts) -> list[int]:
    bags = [bag(t or "") for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(bags):
        for j in range(i):
            shared = sum((a & bags[j]).values())
            if a and shared >= 0.8 * (sum(a.values()) + sum(bags[j].values()) - shared):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(texts))]


def test_classes_match_brute_force(spark):
    pick = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", "...", "one", "one", "one two", "a b c d e", "a b c d e"]
    for _ in range(25):
        base = pick.choices(words, k=pick.randint(40, 400))
        for _ in range(pick.choice([1, 2, 6, 20])):
            copy = list(base)
            for _ in range(int(len(base) * pick.choice([0, 0.005, 0.01, 0.02, 0.05, 0.2]))):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(pick.choices(words, k=60)) for _ in range(200)]
    found = by_id(near_duplicates(documents(spark, texts)))
    assert [found[i]["class_id"] for i in range(len(texts))] == brute_force(texts)


def test_large_groups_of_several_classes_match_brute_force(spark):
    # Every version is a little too far from its base text, and near to one other version only.
    pick = random.Random(3)
    texts, want = [], []
    for group in range(5):
        base = [f"w{group}x{i}" for i in range(400)]
        versions = [" ".join(base)]
        for twins in range(100):
            both, at = list(base), 4 + pick.randrange(160)
            both[at : at + 20] = [f"t{group}x{twins}x{i}" for i in range(20)]
            for one in (0, 1):
                version, at = list(both), 190 + 100 * one + pick.randrange(80)
                version[at : at + 17] = [f"o{group}x{twins}x{one}x{i}" for i in range(17)]
                versions.append(" ".join(version))
        want += [len(texts) + i for i in brute_force(versions)]
        texts += versions
    assert len(set(want)) == 5 * 101
    found = by_id(near_duplicates(documents(spark, texts)))
    assert [found[i]["class_id"] for i in range(len(texts))] == want
    # The linear search alone may lose a few of the 500 links, each between two versions only, but adds none.
    found = by_id(near_duplicates(documents(spark, texts), exact=False))
    links = [i for i, c in enumerate(want) if c != i]
    kept = [i for i in range(len(texts)) if found[i]["class_id"] != i]
    assert set(kept) <= set(links) and all(found[i]["class_id"] == want[i] for i in kept)
    assert len(kept) >= 0.9 * len(links), f"{len(kept)} of {len(links)}"


def test_compared_pairs_do_not_depend_on_a_sample(spark, monkeypatch):
    base = [f"w{i}" for i in range(60)]
    docs = documents(spark, [" ".join([*base[:-1], f"end{i}"]) for i in range(20)])
    monkeypatch.setattr(type(docs), "repartitionByRange", lambda *_: pytest.fail("the bounds of ranges come from a sample"))
    assert {r.class_id for r in near_duplicates(docs, exact=False).collect()} == {0}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    row = (4, "a b c d e f g", "en", "s", 1, "k", "x")
    docs = spark.createDataFrame([row, row, (None, *row[1:]), (9, *row[1:])], DOCS)
    found = sorted((r.doc_id or 0, r.class_id) for r in near_duplicates(docs).collect())
    assert found == [(0, None), (4, 4), (4, 4), (9, 4)]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_sketches_differ_in_no_more_bits_than_bags_in_shingles(spark):
    pick = random.Random(5)
    texts = []
    for size in (3, 70, 250, 262, 500, 530):
        words = [f"w{i}" for i in range(size)]
        for changed in (0, 1, 5, 40):
            texts.append(" ".join(pick.choice(words) if pick.random() < changed / size else w for w in words))
    rows = documents(spark, texts).selectExpr("doc_id AS id", "text")
    bags = rows.mapInArrow(_bags, "id bigint, bag array<bigint>, sketch array<bigint>")
    pairs = bags.toDF("a", "bag_a", "_a").crossJoin(bags.toDF("b", "bag_b", "_b"))
    pairs = pairs.filter("least(size(bag_a), size(bag_b)) >= 0.8 * greatest(size(bag_a), size(bag_b))")
    shingles = "size(array_except(bag_a, bag_b)) + size(array_except(bag_b, bag_a)) AS shingles"
    found = pairs.select("a", "b", _differing_bits("_a", "_b").alias("bits")).collect()
    want = {(r.a, r.b): r.shingles for r in pairs.selectExpr("a", "b", shingles).collect()}
    assert all(r.bits <= want[r.a, r.b] and (r.bits > 0 or not want[r.a, r.b] % 2) for r in found)
    assert sum(r.bits for r in found) > 0.7 * sum(want.values())


def test_versions_too_far_apart_hardly_meet(spark):
    # Each version has its own words at several places of one base text, so any two are well below the similarity.
    pick = random.Random(7)
    texts = []
    for version in range(120):
        words = [f"w{i}" for i in range(160)]
        for at in pick.sample(range(0, 155, 5), 6):
            words[at] = f"v{version}x{at}"
        texts.append(" ".join(words))
    twin = texts[0].split()
    texts.append(" ".join([*twin[:-1], "end"]))
    rows = documents(spark, texts).selectExpr("doc_id AS id", "text")
    bags = rows.mapInArrow(_bags, "id bigint, bag array<bigint>, sketch array<bigint>").cache()
    classed = bags.selectExpr("id", "CAST(size(bag) AS bigint) AS weight", "id AS class")
    met = {frozenset((r.a, r.b)) for r in _sharing_rare_units(bags, classed, 0.8).collect()}
    assert frozenset((0, 120)) in met
    assert len(met) <= len(texts), f"{len(met)} of {len(texts) * (len(texts) - 1) // 2} pairs"
