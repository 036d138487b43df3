from __future__ import annotations

import random

import numpy as np
from llm.rows import DOCS, by_id, documents
from tally.llm.suffix_dedup import LENGTH, remove_repeats, suffix_order


def test_suffix_order_is_that_of_sorting():
    pick = np.random.default_rng(4)
    for size in (1, 2, 7, 60, 300):
        for letters in (1, 2, 5, 250):
            data = pick.integers(0, letters, size).astype(np.uint8)
            text = data.tobytes()
            order = suffix_order(data, depth=size + 8)
            assert order.tolist() == sorted(range(size), key=lambda i: text[i:])


def test_suffix_order_of_some_positions():
    pick = np.random.default_rng(5)
    for size in (1, 2, 7, 60, 300):
        for letters in (1, 2, 5, 250):
            data = pick.integers(0, letters, size).astype(np.uint8)
            wanted = pick.random(size) < 0.2
            text = data.tobytes()
            order = suffix_order(data, depth=size + 8, wanted=wanted)
            assert order.tolist() == sorted(np.flatnonzero(wanted).tolist(), key=lambda i: text[i:])


def brute_force(texts: list[str | None]) -> list[tuple[int, int, int, bytes]]:
    seen: dict[bytes, int] = {}
    found = []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = [False] * len(data)
        for at in range(len(data) - LENGTH + 1):
            string = data[at : at + LENGTH]
            if seen.setdefault(string, i) < i:
                covered[at : at + LENGTH] = [True] * LENGTH
        runs = sum(c and not (k and covered[k - 1]) for k, c in enumerate(covered))
        found.append((len(data), sum(covered), runs, bytes(b for b, c in zip(data, covered) if not c)))
    return found


def test_removed_bytes_match_brute_force(spark):
    pick = random.Random(9)
    letters = "ab cé"
    passages = ["".join(pick.choices(letters + "xyz", k=n)) for n in (45, 49, 50, 51, 80, 400)]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 50, "a" * 300, "ab" * 60, "é" * 40]
    for _ in range(250):
        parts = [pick.choice(passages) if pick.random() < 0.4 else "".join(pick.choices(letters, k=pick.randint(0, 90))) for _ in range(5)]
        texts.append("".join(parts))
    texts += texts[20:40]
    found = by_id(remove_repeats(documents(spark, texts)))
    for i, want in enumerate(brute_force(texts)):
        r = found[i]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want, i


def test_texts_that_share_an_id(spark):
    a, b, c = "alpha beta " * 9, "".join(map(chr, range(40, 120))), "x1y2z3" * 12
    rows = [(1, a), (2, "new " + a), (2, b + "!"), (2, "short"), (3, a), (3, "short"), (4, b + c), (4, c), (5, a)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "k", "x") for i, t in rows], DOCS)
    kept = sorted((r.doc_id, bytes(r.kept).decode()) for r in remove_repeats(docs).collect())
    assert kept == sorted([(1, a), (2, "new"), (2, b + "!"), (2, "short"), (3, ""), (3, "short"), (4, c), (4, c), (5, "")])


def test_odd_tables(spark):
    row = (None, "x" * 90, "en", "s", 1, "k", "x")
    rows = remove_repeats(spark.createDataFrame([row, row, (1, *row[1:]), (1, *row[1:])], DOCS)).collect()
    assert [r.n_removed for r in rows] == [0] * 4
    assert remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
