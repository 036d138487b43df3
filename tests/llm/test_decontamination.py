from __future__ import annotations

import random

import numpy as np

from llm.rows import DOCS, documents
from tally.llm.decontamination import BLOCK, Item, Passages, drop_contaminated, find_leaks, hashed_words, document_leaks, prepare


def test_finds_copies_and_paraphrases_only(spark):
    pick = random.Random(2)
    words = [f"word{i}" for i in range(4000)]
    common = [f"c{i}" for i in range(30)]

    def text(n: int) -> list[str]:
        return [pick.choice(words) if pick.random() < 0.6 else pick.choice(common) for _ in range(n)]

    items = [text(pick.randint(12, 60)) for _ in range(40)]
    benchmark = [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, "")]
    texts, want = [None, "", "..."], set()
    for n in range(600):
        body = text(pick.randint(1, 300))
        if n % 5 == 0:
            i = pick.randrange(len(items))
            leak = [w for w in items[i] if pick.random() > 0.1]
            body[len(body) // 2 : len(body) // 2] = [w.upper() for w in leak]
            want.add((len(texts), i))
        texts.append(" ".join(body))
    found = find_leaks(documents(spark, texts), spark.createDataFrame(benchmark, "item_id bigint, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert len(got & want) >= 0.95 * len(want)
    assert len(got - want) <= 1


def test_copies_without_their_last_words_are_leaks_unless_an_answer_is_missing(spark):
    pick = random.Random(5)
    items = [[f"word{pick.randrange(4000)}" for _ in range(50)] for _ in range(20)]
    around = [[f"other{pick.randrange(4000)}" for _ in range(80)] for _ in items]
    texts = [" ".join(a[:40] + w[:-5] + a[40:]) for w, a in zip(items, around)]
    benchmark = [(i, " ".join(w), "an answer kept elsewhere" if i % 2 else None) for i, w in enumerate(items)]
    benchmark = spark.createDataFrame(benchmark, "item_id bigint, text string, answer string")
    docs = documents(spark, texts)
    whole = {(i, i) for i in range(len(items))}
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark.drop("answer")).collect()} == whole
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(i, j) for i, j in whole if i % 2 == 0}


def test_recall_on_documents_and_odd_tables(spark, sf001):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = {r.item_id: r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    whole = {(d, i) for d, text in docs.items() for i, item in items.items() if len(hashed_words([item])[0]) and item in text}
    got = {(r.doc_id, r.item_id) for r in document_leaks(spark, sf001).collect()}
    assert whole and whole <= got
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    assert find_leaks(spark.createDataFrame([], DOCS), benchmark).count() == 0
    docs = documents(spark, ["x"])
    assert drop_contaminated(docs, benchmark.limit(0)).columns == docs.columns


def test_words_around_passages_match_a_plain_search():
    pick, vocabulary = np.random.default_rng(1), 50
    for blocks, skip, size, margin in [(1, 0, 1, 3), (2, 0, 2, 4), (3, 1, 2, 1), (20, 4, 9, 3), (20, 0, 20, 40)]:
        grid = pick.integers(0, vocabulary + 1, (blocks, BLOCK))
        passages = Passages(grid, np.arange(blocks) * BLOCK, np.zeros(blocks, int), skip, size)
        held = np.unpackbits(passages.near(vocabulary, margin), axis=1)[:, :vocabulary]
        for row, at in zip(held, range(skip, skip + size)):
            around = set(grid[max(0, at - margin) : at + margin + 2].ravel().tolist())
            assert set(np.flatnonzero(row).tolist()) == around - {vocabulary}


def test_latent_dimensions_come_from_all_documents(spark):
    # With other ids the documents stay the same, and so must the dimensions.
    pick = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    items = [Item(i, w, w[:0]) for i, w in enumerate(hashed_words([" ".join(pick.choices(words, k=30)) for _ in range(20)]))]
    texts = [" ".join(pick.choices(words, k=20)) for _ in range(9000)]
    cosines = []
    for start in (0, 1_000_000):
        queries = prepare(documents(spark, texts, start).selectExpr("doc_id AS id", "text"), items).queries
        cosines.append(queries.T @ queries)
    assert np.abs(cosines[0] - cosines[1]).max() < 1e-3


def test_search_reads_documents_only(spark):
    docs = documents(spark, ["one two three"]).localCheckpoint()
    path_of_rows = docs._jdf.queryExecution().executedPlan().toString().count("ExistingRDD")
    for text, n in (("one two three", 1), ("", 0)):
        leaks = find_leaks(docs, spark.createDataFrame([(1, text)], "item_id bigint, text string"))
        assert leaks._jdf.queryExecution().executedPlan().toString().count("ExistingRDD") <= path_of_rows
        assert leaks.count() == n
