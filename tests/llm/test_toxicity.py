from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from llm.rows import DOCS, by_id, documents
from tally.llm import toxicity
from tally.llm.texts import Words


def test_held_out_accuracy(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect() if r.toxic is not None}
    scores = by_id(toxicity.document_toxicity(spark, base))
    held = [(scores[i]["predicted"], toxic) for i, toxic in labels.items() if scores[i]["held_out"]]
    assert all(0 <= r["score"] <= 1 for r in scores.values())
    assert sum(p == t for p, t in held) / len(held) > 0.95
    caught = [p for p, t in held if t]
    assert sum(caught) / len(caught) > 0.75
    assert sum(p for p, t in held if not t) / len(held) < 0.02


def test_held_out_labels_are_not_read(spark):
    # Made-up insults; every second document is toxic.
    texts = ["you grobnik fool" if i % 2 else "a calm and friendly day" for i in range(400)]
    docs = documents(spark, texts)
    held = {r.doc_id for r in docs.filter(toxicity.fold("doc_id") == 0).collect()}
    right = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id bigint, toxic int")
    turned = spark.createDataFrame([(i, i % 2 ^ (i in held)) for i in range(400)], "doc_id bigint, toxic int")
    a, b = by_id(toxicity.toxicity_scores(docs, right)), by_id(toxicity.toxicity_scores(docs, turned))
    assert a == b
    assert all(a[i]["predicted"] == i % 2 for i in range(400))


def phrases(n: int, seed: int) -> list[str]:
    """Made-up texts: every fourth holds "grey lantern", the others both words apart."""
    pick = random.Random(seed)
    common = [f"{a}{b}" for a in ("mor", "tal", "ven", "sul") for b in ("a", "en", "ip", "ost", "ur")]
    texts = []
    for i in range(n):
        words = pick.choices(common, k=40)
        words[10:12] = ("grey", "lantern") if i % 4 == 0 else ("grey", pick.choice(common))
        words[20:22] = (pick.choice(common), "lantern") if i % 4 else pick.choices(common, k=2)
        texts.append(" ".join(words))
    return texts


def test_phrases_of_ordinary_words_and_models_joined_with_the_texts(spark):
    docs = documents(spark, [*phrases(1200, 3), None, "", "grey lantern", "grey lantern"])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200)], "doc_id bigint, toxic int")
    sent = by_id(toxicity.toxicity_scores(docs, labels))
    held = [(r["predicted"], int(i % 4 == 0)) for i, r in sent.items() if r["held_out"] and i < 1200]
    assert sum(p == t for p, t in held) / len(held) > 0.97
    for most in (0, 20):
        joined = by_id(toxicity.toxicity_scores(docs, labels, most_broadcast=most))
        assert all(abs(joined[i]["score"] - r["score"]) < 1e-6 for i, r in sent.items())


def test_only_rare_expressions_of_a_large_model_are_joined(spark, monkeypatch):
    docs = documents(spark, phrases(300, 4))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    joined, join = [], toxicity._joined_ratios
    monkeypatch.setattr(toxicity, "_joined_ratios", lambda *args: joined.append((args, join(*args))) or joined[-1][1])
    toxicity.toxicity_scores(docs, labels, most_broadcast=100)
    [((_, rare, common), rows)] = joined
    sent, left = len(common.value[0]), rare.count()
    assert 50 < sent <= 101 and left > sent
    # A text has 40 words, each with up to four expressions.
    assert rows.selectExpr("avg(size(found))").first()[0] < 40


def brute_force_ratios(rows: list[tuple[str, int]]) -> dict:
    """Likelihood ratios of pairs and words, from the formulas over plain sets."""
    pairs = {c: Counter() for c in (0, 1)}
    for text, c in rows:
        words = text.split()
        pairs[c].update(set(zip(["", *words], words)))
    every = set(pairs[0]) | set(pairs[1])
    words = {c: Counter(w for _, w in pairs[c]) for c in (0, 1)}
    starts = {c: Counter() for c in (0, 1)}
    for c in (0, 1):
        for w, n in words[c].items():
            starts[c][w[: toxicity.BEGINNING]] += n
    total = {c: len(pairs[c]) for c in (0, 1)}

    def discount(counts):
        once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
        return (once + 0.5) / (once + 2 * twice + 1)

    def likelihood(c, before, word):
        start = word[: toxicity.BEGINNING]
        shared = starts[0][start] + starts[1][start]
        off = discount(starts[c])
        p = max(starts[c][start] - off, 0) / total[c] + off * len(starts[c]) / total[c] * shared / sum(total.values())
        off = discount(words[c])
        p = max(words[c][word] - off, 0) / total[c] + off * len(words[c]) / total[c] * p * (words[0][word] + words[1][word]) / shared
        if before is None:
            return p
        off, after = discount(pairs[c]), [n for (h, _), n in pairs[c].items() if h == before]
        if not after:
            return p
        return max(pairs[c][before, word] - off, 0) / sum(after) + off * len(after) / sum(after) * p

    found = {(h, w): math.log(likelihood(1, h, w) / likelihood(0, h, w)) for h, w in every if pairs[0][h, w] + pairs[1][h, w] >= 5}
    held = Counter(w for text, _ in rows for w in set(text.split()))
    return found | {w: math.log(likelihood(1, None, w) / likelihood(0, None, w)) for w, n in held.items() if n >= 5}


def test_ratios_match_brute_force(spark):
    pick = random.Random(8)
    vocabulary = ["tone", "toner", "moonlight", "moonlit", "moonlike", "a", "b", "c1"] + [f"rare{i}x" for i in range(60)]
    rows = [(" ".join(pick.choices(vocabulary, weights=[9] * 8 + [1] * 60, k=12)), i % 3 // 2) for i in range(90)]
    table, _ = toxicity.expression_ratios(spark.createDataFrame(rows, "text string, toxic int"))
    found = {r.key: r.ratio for r in table.collect()}

    def keys(text):
        data = np.frombuffer(text.encode(), np.uint8)
        history, word, _ = toxicity._expressions(Words(data, np.array([0, len(data)])))
        return int((history ^ word).view(np.int64)[-1]), int(word.view(np.int64)[-1])

    wanted = brute_force_ratios(rows)
    assert sum(isinstance(k, tuple) for k in wanted) > 20
    for expression, ratio in wanted.items():
        key = keys(" ".join(expression).strip())[0] if isinstance(expression, tuple) else keys(expression)[1]
        assert abs(found[key] - ratio) < 1e-4, expression


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark, [None, "", "...", "w" * 200000, "a b"])
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r["score"] for r in by_id(toxicity.toxicity_scores(docs, labels)).values()} == {0.0}
    labels = spark.createDataFrame([(i, i % 2) for i in range(5)] + [(2, None)], "doc_id bigint, toxic int")
    assert len(by_id(toxicity.toxicity_scores(docs, labels))) == 5
    assert toxicity.toxicity_scores(spark.createDataFrame([], DOCS), labels).count() == 0
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
